"""Column expressions for row-level and aggregate business rules."""
