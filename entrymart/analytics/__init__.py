"""Analytical queries on the star schema. Each takes DataFrames, either read from storage or freshly built."""
