"""Column expressions: JSON fields, lenient event times, tokens and line formats."""
