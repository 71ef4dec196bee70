"""Streaming jobs over typed events."""
