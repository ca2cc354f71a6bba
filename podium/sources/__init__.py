"""Readers and writers: Parquet tables and zones, landed CSV, JDBC, message topics."""
