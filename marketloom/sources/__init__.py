"""Readers and writers for landed Parquet tables, CSV files, JDBC and atomically published tables."""
