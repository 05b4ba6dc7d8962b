"""Column expressions of the study (trimming, number parsing, sector groups, shares)."""
