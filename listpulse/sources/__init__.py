"""Readers for a list server's tables: a Parquet warehouse, exported files, JDBC and raw dumps."""
