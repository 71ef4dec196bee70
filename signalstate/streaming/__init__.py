"""Structured Streaming jobs and the ingestion pipeline that combines them."""
