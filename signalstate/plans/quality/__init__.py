"""Data quality checks for events and the history and state stores."""
