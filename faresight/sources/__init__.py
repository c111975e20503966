"""Readers and writers: Parquet tables, CSV and JSON files, monthly file sets,
JDBC, paged API responses and nested-record normalisation."""
