"""Jobs that analyze legislators and their terms of office."""
