"""Column expressions. All use built-in Spark functions, so no rows are serialized to Python."""
