"""Column expressions: built-in Spark functions composed for this domain."""
