"""Column expressions and the per-page selection helpers."""
