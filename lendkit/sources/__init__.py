"""Readers and writers for Parquet warehouses, CSV files and relational databases."""
