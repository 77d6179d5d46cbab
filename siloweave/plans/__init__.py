"""Named consolidation queries, as functions that transform unioned source tables into a DataFrame."""
