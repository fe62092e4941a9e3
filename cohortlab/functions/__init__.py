"""Column expressions and conversion helpers shared by the operators."""
