"""Column expressions for tags, timestamps, JSON parsing and exact fractions."""
