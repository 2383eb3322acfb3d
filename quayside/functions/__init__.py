"""Column expressions. All are built from native Spark functions and never fail on malformed strings."""
