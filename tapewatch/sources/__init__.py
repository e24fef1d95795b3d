"""Data sources and sinks: input tables, topics, stores and scratch space."""
