"""End-to-end batch jobs: each composes operators and writes to the store."""
