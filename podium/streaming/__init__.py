"""Incremental ingestion of the request logs with Structured Streaming."""
