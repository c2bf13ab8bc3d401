"""Column functions that take columns and return expressions composed of Spark built-in functions."""
