"""Column expressions shared by the operators: rounding, calendar, scores, labels."""
