"""Readers for landed tables, record streams and rule files."""
