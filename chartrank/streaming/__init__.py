"""Structured Streaming versions of the chart, search and ingest jobs."""
