"""Column expressions, join helpers and window helpers shared by the operators."""
