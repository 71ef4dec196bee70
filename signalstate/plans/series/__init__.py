"""Time series jobs over the event history."""
