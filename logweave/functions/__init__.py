"""Column expressions: whole-string patterns, clock arithmetic, path and text helpers."""
