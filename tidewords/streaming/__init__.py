"""Structured Streaming jobs: the trending and search pipelines kept current
while posts, raw lines, count requests or search clauses arrive as files."""
