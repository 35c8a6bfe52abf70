"""Column expressions for parsing and interpreting run record fields."""
