"""Readers and writers: Parquet scans, CSV loading, the delivery ledger, stored tables."""
