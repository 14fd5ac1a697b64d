"""Pipelines that build a single layer or run bronze, silver and gold in order."""
