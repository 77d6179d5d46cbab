"""Data sources: the source registry, exported files and live databases."""
