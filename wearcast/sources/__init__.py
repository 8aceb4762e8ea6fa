"""Readers and writers: Parquet inputs, CSV files, settings and stored tables."""
