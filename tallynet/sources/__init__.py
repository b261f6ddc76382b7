"""Readers and writers for tables, CSV files, date-partitioned directories and model files."""
