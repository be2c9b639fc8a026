"""Column expressions and generators shared by the operators and plans."""
