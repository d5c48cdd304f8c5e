"""Whole jobs over the stored tables, and the materialization of all products."""
