"""Streaming ingestion jobs."""
