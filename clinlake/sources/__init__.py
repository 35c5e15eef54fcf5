"""Readers and writers for input tables, landing files, live databases and lake zones."""
