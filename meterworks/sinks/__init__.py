"""Retry-safe writers for Parquet folders and catalog tables. Old data is retained until new data is fully written."""
