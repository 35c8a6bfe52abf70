"""Domain-independent operators that are robust to key skew."""
