"""Surveillance and compliance logic, implemented as DataFrame transformations."""
