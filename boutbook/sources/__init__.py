"""Readers and writers for Parquet tables, CSV directories, workbooks and shared scratch space."""
