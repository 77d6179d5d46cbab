"""Consolidate accounts and activity from many databases that share one schema, on Spark."""

__version__ = "0.1.0"
