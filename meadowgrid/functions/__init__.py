"""Column expressions: grid geometry, time windows and wire formats."""
