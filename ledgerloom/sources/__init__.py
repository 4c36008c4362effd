"""Readers and writers for CSV deliveries and the lake's Parquet tables and journals."""
