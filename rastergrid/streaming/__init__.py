"""Structured Streaming jobs over the ingest run log."""
