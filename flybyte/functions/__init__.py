"""Column expressions and numeric helpers that run on executors."""
