"""Structured Streaming versions of ingestion, scoring and indicator maintenance."""
