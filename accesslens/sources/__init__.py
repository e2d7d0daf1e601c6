"""Readers and writers: stored tables, text and CSV logs, live feeds and sinks."""
