"""Column expressions for paths, labels, scores and deterministic random numbers."""
