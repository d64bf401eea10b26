"""Column expressions shared by the operators: text, number and date rules."""
