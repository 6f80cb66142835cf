"""Column expressions: cell parsing and model scoring."""
