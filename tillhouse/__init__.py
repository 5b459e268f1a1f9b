"""Retail analytics on Spark: build a star schema, reports and streaming metrics from raw invoice files."""

__version__ = "0.1.0"
