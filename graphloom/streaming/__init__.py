"""Structured Streaming ingestion of page and link lines."""
