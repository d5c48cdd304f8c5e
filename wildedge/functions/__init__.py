"""Column expressions and the NumPy kernels used inside Arrow-batched tasks."""
