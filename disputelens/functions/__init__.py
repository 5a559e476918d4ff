"""Column expressions shared by the operators: measures, formatters and load rules."""
