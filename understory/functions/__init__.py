"""Column expressions, and the small NumPy helpers that run on Arrow batches inside tasks."""
