"""Merge change feeds into stored tables and propagate the changes to the gold layer."""
