"""Generic DataFrame operators, parameterized by grouping keys and numeric columns."""
