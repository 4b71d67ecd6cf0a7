"""Ingestion of uploaded CSV and JSON files from outside the warehouse."""
