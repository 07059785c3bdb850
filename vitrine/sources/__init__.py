"""Readers and writers: topic records, Parquet tables, JDBC and the console."""
