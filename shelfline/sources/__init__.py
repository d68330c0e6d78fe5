"""Readers and writers: CSV, Parquet, message topics and versioned tables."""
