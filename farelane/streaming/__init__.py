"""Streaming ingestion and running aggregates over arriving trip files."""
