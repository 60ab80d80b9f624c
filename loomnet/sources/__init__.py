"""Readers and writers: Parquet tables, CSV text, digit image files, CSV sinks."""
