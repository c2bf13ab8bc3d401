"""Domain-independent operators that take DataFrames and return a DataFrame."""
