"""Column functions: text cleanup, strict number parsing and field rules."""
