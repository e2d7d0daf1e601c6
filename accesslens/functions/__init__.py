"""Column expressions and per-batch numeric helpers shared by the operators."""
