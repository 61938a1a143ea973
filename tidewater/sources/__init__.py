"""Readers: landed Parquet tables, delimited files, JSON Lines, JDBC and HTTP."""
