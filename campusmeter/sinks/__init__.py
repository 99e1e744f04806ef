"""Sinks for stored tables, file exports and intermediate results. Nothing in this package deletes files."""
