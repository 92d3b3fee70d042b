"""Incremental load jobs: streaming ingestion and keyed merges into stored tables."""
