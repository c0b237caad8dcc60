"""Typed table scans and file sources and sinks."""
