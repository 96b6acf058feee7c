"""Data quality checks, data profiling, and quarantine tables for rows rejected during the load."""
