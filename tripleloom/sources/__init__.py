"""Readers and writers for dumps, TSV folders, versioned tables and scratch space."""
