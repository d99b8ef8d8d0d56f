"""Column expressions and the fixed label and price tables."""
