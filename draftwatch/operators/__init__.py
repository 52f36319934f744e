"""Reusable DataFrame operators, independent of where the data is stored."""
