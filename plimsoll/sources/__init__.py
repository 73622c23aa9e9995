"""Readers and writers for Parquet tables, CSV files, raw manifests and keyed tables."""
