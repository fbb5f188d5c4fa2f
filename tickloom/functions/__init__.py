"""Column expressions: time arithmetic, validity checks, JSON fields and indicator formulas."""
