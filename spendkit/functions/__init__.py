"""Column expressions: text parsing and deterministic random draws."""
