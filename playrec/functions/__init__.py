"""Column expressions shared by the operators: JSON tests and paths."""
