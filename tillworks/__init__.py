"""Tillworks: ingestion, modelling and data quality for a restaurant chain's point-of-sale data, on Spark."""
