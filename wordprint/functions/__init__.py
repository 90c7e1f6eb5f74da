"""Column expressions and NumPy routines that run on executors."""
