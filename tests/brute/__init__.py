"""Brute-force, pure Python reference implementations used to verify the library's results."""
