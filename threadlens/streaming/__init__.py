"""Structured Streaming ingestion of landed thread documents."""
