"""Column expressions for dates, money, text, parsing and hashing."""
