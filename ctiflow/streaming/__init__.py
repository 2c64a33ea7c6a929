"""Structured Streaming ingestion of landed payloads."""
