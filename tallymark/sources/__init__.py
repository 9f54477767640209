"""Readers and writers for Parquet tables, CSV files, workbooks and databases."""
