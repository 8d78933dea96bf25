"""Structured Streaming forms of the ingest, queue-status and run-health jobs."""
