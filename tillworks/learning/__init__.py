"""Lightweight statistical models of sales data, fitted and scored with aggregations and joins."""
