"""Readers and writers: review CSV exports, line tables, Parquet and CSV sinks."""
