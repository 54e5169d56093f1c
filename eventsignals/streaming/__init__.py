"""Incremental ingestion and mart refresh with Structured Streaming."""
