"""DataFrame transformations that do not modify stored tables."""
