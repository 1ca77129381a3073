"""Column expression builders that take column names and use Spark's built-in functions."""
