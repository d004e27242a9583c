"""Readers and writers for Parquet, CSV, JSON, Avro and JDBC."""
