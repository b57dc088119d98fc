"""Column expressions for parsing, formatting and classification, using Spark's built-in functions."""
