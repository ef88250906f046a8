"""Readers and writers for source tables, databases, CSV, and per-airport and versioned tables."""
