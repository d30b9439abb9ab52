"""Readers for the nine source files."""
