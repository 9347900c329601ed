"""Structured Streaming ingest of arriving upload lines."""
