"""Column expressions: prices, ratios, identifiers and accuracy metrics."""
