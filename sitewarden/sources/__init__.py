"""Readers and writers for input tables, ZIP archives, CSV exports and commit-based tables."""
