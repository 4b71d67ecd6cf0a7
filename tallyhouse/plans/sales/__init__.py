"""Reports on the warehouse's order lines and products."""
