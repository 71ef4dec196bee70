"""Conversions between JSON payloads, typed events, snapshots and documents."""
