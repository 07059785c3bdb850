"""Column functions: pure expressions that run inside Spark's generated code."""
