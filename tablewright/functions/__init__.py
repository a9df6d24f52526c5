"""Column expressions and their supporting scalar helpers."""
