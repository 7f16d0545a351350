"""Column expressions shared by all operators, using only Spark built-in functions."""
