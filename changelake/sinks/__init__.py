"""Writes into lake tables (catalog tables over Parquet) and Parquet folders."""
