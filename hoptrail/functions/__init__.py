"""Column expressions for timestamps, headers and JSON serialization of traces."""
