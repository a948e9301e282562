"""Readers and writers: parquet tables, raw CSV manifest lines, prediction files."""
