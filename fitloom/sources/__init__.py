"""Readers and writers for tables, CSV files, uploads, media folders and reports."""
