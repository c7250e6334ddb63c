"""Queries over a data folder: each takes (spark, root) and returns a DataFrame."""
