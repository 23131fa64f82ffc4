"""Readers for tables, folders of Parquet files and URLs."""
