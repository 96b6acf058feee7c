"""Build, validate, maintain and analyse a star schema of border arrivals on Spark."""

__version__ = "0.1.0"
