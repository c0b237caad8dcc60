"""Reusable DataFrame operators: ranking, vector search, spatial joins, series."""
