"""Column expressions: cell contracts, text folding, response classification."""
