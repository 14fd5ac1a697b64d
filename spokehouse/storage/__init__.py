"""Output storage: table and directory targets, partitioning, upserts and scratch space."""
