"""Column expressions built from native Spark functions, so they run in generated code without UDFs."""
