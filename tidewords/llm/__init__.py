"""Operators that turn a web-scale document collection into training data.

Each module holds one operator and the job that applies it to a table of the
data folder. Nothing outside this subpackage depends on it.
"""
