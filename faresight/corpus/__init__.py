"""Corpus jobs: counting, profiling, tokenising, cleaning and chunking text,
and stripping and auditing C source files.  Each takes a table of documents
and returns a table; lengths are in code points."""
