"""Scans, sources and sinks: stored tables, landed CSV files, CSV export."""
