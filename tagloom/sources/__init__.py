"""Readers and writers: parquet inputs, CSV, stored listing pages, JDBC."""
