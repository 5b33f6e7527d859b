"""Incremental ingestion of arriving order lines with Structured Streaming."""
