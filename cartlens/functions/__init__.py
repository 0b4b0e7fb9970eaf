"""Column expressions shared by the operators: cleaning, sets, rounding, rule metrics."""
