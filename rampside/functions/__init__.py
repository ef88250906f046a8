"""Column expressions for timestamps, missing values, categories and error metrics."""
