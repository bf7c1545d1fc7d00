"""Readers and writers for raw files, Parquet tables, object stores and relational databases."""
