"""Readers and writers: Parquet tables, CSV files, tower downloads and versioned outputs."""
