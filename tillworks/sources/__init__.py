"""Readers and parsers for source data from the stores and their systems."""
