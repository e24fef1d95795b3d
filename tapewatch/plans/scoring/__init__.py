"""Batch and streaming trade scoring."""
