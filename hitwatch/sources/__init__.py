"""Readers and writers for text logs, Parquet tables, text reports and streaming feeds."""
