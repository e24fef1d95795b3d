"""Models fitted to trade and alert data."""
