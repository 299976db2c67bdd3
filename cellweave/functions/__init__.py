"""Column expressions shared by the operators: value text and hex key checks."""
