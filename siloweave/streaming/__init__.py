"""Structured Streaming jobs that update tables from incoming activity log files."""
