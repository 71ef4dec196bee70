"""The latest state per vehicle."""
