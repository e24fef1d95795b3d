"""Serving layer: the dashboard, listings and responses to read requests."""
