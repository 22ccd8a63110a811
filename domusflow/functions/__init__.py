"""Column builders: the per-row cleaning rules as Spark expressions."""
