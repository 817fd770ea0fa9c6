"""Readers and writers for input tables, landed JSON files and shared scratch space."""
