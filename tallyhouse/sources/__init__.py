"""Readers and writers for input tables, uploaded files, exports and stored tables."""
