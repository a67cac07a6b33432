"""Column expressions shared by the operators: JSON values, text, times, keys."""
