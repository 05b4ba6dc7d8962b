"""Incremental ingestion of project-record releases with Structured Streaming."""
