"""Column expressions for the booking rules, using only built-in Spark functions."""
