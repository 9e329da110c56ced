"""Column expressions, and the numpy and Arrow helpers that run inside tasks."""
