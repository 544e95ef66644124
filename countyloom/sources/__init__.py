"""Data sources: input tables, CSV files, ZIP archives and HTTP services."""
