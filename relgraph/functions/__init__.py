"""Column expressions for typed ids, path labels and printed chains."""
