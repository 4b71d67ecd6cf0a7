"""Monthly retail sales by business type."""
