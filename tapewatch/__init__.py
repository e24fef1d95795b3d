"""Tapewatch: trade surveillance and compliance analytics on PySpark."""

__version__ = "0.1.0"
