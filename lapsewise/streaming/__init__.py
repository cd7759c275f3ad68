"""Structured Streaming ingestion of sales lines and the views kept current by it."""
