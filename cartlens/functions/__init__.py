"""Column expressions: amounts, calendar arithmetic, JSON values, hashing, rules."""
