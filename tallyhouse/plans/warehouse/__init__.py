"""Sales warehouse with a medallion architecture: bronze (raw), silver (cleaned) and gold (star schema)."""
