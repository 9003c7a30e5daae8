"""Validation, ingestion and monitoring of uploaded CSV files."""
