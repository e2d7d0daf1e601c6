"""Structured Streaming operators for the live feed of log records."""
