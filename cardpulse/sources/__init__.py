"""Readers and writers for feeds, CSV files, SQL databases and stored Parquet tables."""
