"""Column helpers shared by the operators: missing-value rules, rounding, paths."""
