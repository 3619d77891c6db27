"""Readers and writers: post tables, raw feed lines, stop words, request tables,
and the table forms of sketches, filters and the search index."""
