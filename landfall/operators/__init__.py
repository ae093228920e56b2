"""DataFrame operators: cleaning builders, merges, ids, checks' building blocks."""
