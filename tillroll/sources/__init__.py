"""Readers and writers: Parquet tables, CSV landing folders and the catalog."""
