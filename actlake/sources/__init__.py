"""Readers and writers of activity data: Parquet tables, monthly CSV files and raw CSV lines."""
