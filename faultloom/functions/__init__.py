"""Column expressions and their supporting array kernels."""
