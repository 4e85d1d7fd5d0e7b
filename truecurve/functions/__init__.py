"""Column expressions: JSON parsing, type conversion, categories, scores and exact rounding."""
