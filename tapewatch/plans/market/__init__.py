"""Price and trading activity analytics."""
