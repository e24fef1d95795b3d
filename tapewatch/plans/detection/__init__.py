"""Market manipulation detection."""
