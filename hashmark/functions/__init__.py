"""Column expressions: everything that is computed from one row alone."""
