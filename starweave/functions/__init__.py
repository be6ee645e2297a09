"""Column expressions and row keys."""
