"""Jobs that read the sources and update the warehouse."""
