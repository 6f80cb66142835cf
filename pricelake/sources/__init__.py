"""Readers of the delivered tables, delivered CSV files and the zones the jobs write."""
