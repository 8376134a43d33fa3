"""Readers and writers: raw tables, CSV, Parquet, JDBC, warehouses, the weather service."""
