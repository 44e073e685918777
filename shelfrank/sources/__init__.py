"""Readers and writers for Parquet tables, raw delimited files and ranker text files."""
