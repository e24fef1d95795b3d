"""Domain-agnostic, skew-resistant building blocks that avoid sending a hot key to a single task."""
