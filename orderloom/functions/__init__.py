"""Column expressions: business rules, keys, time arithmetic and measure definitions."""
