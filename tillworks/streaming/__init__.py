"""Streaming jobs for exports and the change feed, and the tables that they maintain."""
