"""Column expressions: text rules, array arithmetic and seeded hashing."""
