"""Column expressions for rounding, date handling and row-level procurement rules."""
