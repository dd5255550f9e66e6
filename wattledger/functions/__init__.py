"""Column expressions for timestamps, numbers, money and JSON, using only built-in Spark functions."""
