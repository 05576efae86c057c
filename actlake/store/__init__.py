"""The day-partitioned event store: Parquet sink, external table, load ledger and loader."""
