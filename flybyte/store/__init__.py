"""State persisted between job runs: keyed tables, views, run outputs and models."""
