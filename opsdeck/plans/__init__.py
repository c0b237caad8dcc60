"""Jobs over the exported tables, one module per domain."""
