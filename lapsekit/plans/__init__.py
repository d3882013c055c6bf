"""The analyses, grouped by theme. Each takes source DataFrames and returns a DataFrame."""
