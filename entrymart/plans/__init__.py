"""Logical plans for the star schema: dimensions, staging and the fact table."""
