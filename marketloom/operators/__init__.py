"""Domain-independent distributed operators that take DataFrames and column names."""
