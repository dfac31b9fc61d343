"""Column expressions for the warehouse's business rules, using only built-in Spark functions."""
