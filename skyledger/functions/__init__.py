"""Column expressions used across the catalog: all built-in Spark functions."""
