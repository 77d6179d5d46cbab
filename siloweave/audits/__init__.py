"""Sync health and source data quality checks."""
