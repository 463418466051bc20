"""Column expressions: payload parsing, event time and JSON encoding."""
