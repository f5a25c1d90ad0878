"""Models trained on item data."""
