"""Ingestion of trades from exchange frames."""
