"""Sinks: Parquet and JSON files, JDBC tables and keyed tables that grow by batches."""
