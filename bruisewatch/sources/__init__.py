"""Scans and sinks: Parquet tables, recording CSVs and the point store."""
