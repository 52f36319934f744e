"""Models trained on historical vault data."""
