"""Brute-force reference implementations of the page and archive jobs (standard library only)."""
