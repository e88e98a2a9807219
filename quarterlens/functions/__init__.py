"""Column expressions for cleaning, parsing, validating and formatting filing data."""
