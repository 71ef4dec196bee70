"""The ingestion pipeline and its stages."""
