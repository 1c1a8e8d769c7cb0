"""Column expressions. All use native Spark SQL, so they behave the same in batch and streaming queries."""
