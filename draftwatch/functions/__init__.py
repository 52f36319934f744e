"""Column expressions for dates and file names."""
