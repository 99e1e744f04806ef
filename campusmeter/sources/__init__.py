"""Readers for source tables, rule tables and saved text files, all with explicit schemas."""
