"""Maintenance jobs for stored tables: compaction, file withdrawal and PII erasure."""
