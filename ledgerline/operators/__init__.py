"""Relational operators, row numbering, pagination and profiles."""
