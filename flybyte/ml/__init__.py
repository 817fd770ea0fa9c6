"""Training, scoring and analysis of the boosted-tree hazard classifier."""
