"""Column expressions: calendar buckets, versions, ratios and wire-format rules."""
