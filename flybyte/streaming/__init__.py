"""Structured Streaming versions of ingest, scoring and monitoring."""
