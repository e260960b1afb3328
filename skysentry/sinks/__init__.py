"""Sinks: hourly Parquet archives and the keyed live store."""
