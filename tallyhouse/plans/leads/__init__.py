"""Reports on sales leads, the resulting sales, and salespeople."""
