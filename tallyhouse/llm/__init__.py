"""Operators that turn a crawl into training data: cleaning, deduplication, search, packing and archiving.

Nothing else in the library depends on this package. See `README.md` in this directory for a guide.
"""
