"""Structured Streaming upkeep of the live table and the status check."""
