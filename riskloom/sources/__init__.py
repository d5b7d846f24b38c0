"""Readers and writers for data files, split files, run records and versioned tables."""
