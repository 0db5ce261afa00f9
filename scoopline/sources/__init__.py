"""Readers and writers for the shop's tables: Parquet (default), CSV, JSON documents and JDBC."""
