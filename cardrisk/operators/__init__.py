"""Exact grouping, window, join and graph operators that handle heavily skewed keys."""
