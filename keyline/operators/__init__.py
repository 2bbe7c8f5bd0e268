"""Reusable DataFrame operators for keyed logs and tables."""
