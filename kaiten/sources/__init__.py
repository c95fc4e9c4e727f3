"""Readers for the landed exports: typed Parquet tables, CSV files and the folder listing."""
