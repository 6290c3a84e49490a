"""Readers and writers: files (CSV, Parquet, JSON, text, any format) and JDBC."""
