"""Parquet tables on any Spark-supported file system."""
