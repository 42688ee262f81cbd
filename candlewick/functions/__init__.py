"""Column expressions based on Spark's built-in functions, and a few NumPy kernels."""
