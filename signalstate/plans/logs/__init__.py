"""Log maintenance and inspection."""
