"""Structured Streaming versions of the traffic ingest and of the vault load."""
