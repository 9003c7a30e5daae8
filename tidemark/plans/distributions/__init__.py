"""Statistics for distribution charts and comparisons of reference and current data."""
