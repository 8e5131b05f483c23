"""Readers and writers for Parquet tables, CSV files and tables that support upserts."""
