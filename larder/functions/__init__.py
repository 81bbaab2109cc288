"""Column expressions shared across jobs. All use built-in Spark functions, with no Python UDFs."""
