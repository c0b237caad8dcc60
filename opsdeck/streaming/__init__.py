"""Structured Streaming forms of the log, change and metric jobs."""
