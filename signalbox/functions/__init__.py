"""Column expressions for the data formats used in transit feeds."""
