"""Readers and writers for Parquet tables, CSV files, CSV deliveries and tables maintained by streaming jobs."""
