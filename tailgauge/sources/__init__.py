"""Readers and writers for typed tables, raw JSON lines, other log formats and stored results."""
