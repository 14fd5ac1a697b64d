"""Data sources: Parquet data directories, CSV landing areas, line archives and replayed tables."""
