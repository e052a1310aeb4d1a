"""Column expressions of the POS domain; all are built-in Spark SQL."""
