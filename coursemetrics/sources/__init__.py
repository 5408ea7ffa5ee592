"""Readers and writers for the platform's text, CSV, positional and Parquet files."""
