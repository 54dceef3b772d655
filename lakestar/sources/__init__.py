"""Readers and writers for bronze tables, landing folders and Parquet table folders."""
