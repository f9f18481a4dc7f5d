"""Structured Streaming and incremental ingestion jobs."""
