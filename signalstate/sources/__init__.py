"""Readers and writers for input tables, logs and the tables that the jobs maintain."""
