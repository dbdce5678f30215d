"""Domain-independent DataFrame operations that Spark does not provide."""
