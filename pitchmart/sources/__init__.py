"""Readers for endpoints, JSON documents, CSV files, relational tables and landed Parquet tables."""
