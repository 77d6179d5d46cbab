"""Data sinks: the warehouse, its watermarks and exported reports."""
