"""Event history maintenance and queries."""
