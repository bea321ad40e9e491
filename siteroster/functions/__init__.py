"""Column expressions and small executor-side helpers."""
