"""Scans and sinks: project tables, CSV files, the trade store and the feed itself."""
