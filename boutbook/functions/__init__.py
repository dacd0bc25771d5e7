"""Column expressions for text, numbers, time and identifiers."""
