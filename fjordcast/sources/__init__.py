"""Readers for landed inputs (Parquet, CSV archives, JSON documents) and the JDBC sink."""
