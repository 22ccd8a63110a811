"""Continuous ingestion of export lines with Structured Streaming."""
