"""Readers: Parquet tables, text, CSV, JDBC and streaming sources."""
