"""Query plan patterns that preserve parallelism under heavy key skew."""
