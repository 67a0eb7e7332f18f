"""Declared table schemas and validated reads."""
