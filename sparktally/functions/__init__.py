"""Column expressions shared by the operators: tokenising and seeded hashes."""
