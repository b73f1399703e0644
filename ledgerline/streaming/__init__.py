"""Structured Streaming ingestion of landed records."""
