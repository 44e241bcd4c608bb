"""Incremental ingest of landed feeds with Structured Streaming."""
