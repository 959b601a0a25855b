"""Sync accounting databases into a Parquet warehouse with Spark, and report on them."""

__version__ = "0.1.0"
