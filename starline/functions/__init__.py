"""Column expressions for parsing, validating and formatting values."""
