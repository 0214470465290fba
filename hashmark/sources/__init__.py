"""Data I/O: source schemas, CSV interchange formats and Parquet tables."""
