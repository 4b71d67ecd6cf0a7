"""Queries and maintenance jobs for customers, orders, line items, parts and suppliers."""
