"""Column expressions that compute one value per row."""
