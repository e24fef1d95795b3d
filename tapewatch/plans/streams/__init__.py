"""Stateful analyses of the trade and signal streams."""
