"""Ingestion of uploaded files and media collections, and data quality checks on tables."""
