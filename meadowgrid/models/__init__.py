"""Models trained on bee tracks and evaluated on held-out data."""
