"""Audit trail logging, validation and hash chaining."""
