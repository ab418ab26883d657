"""Batch and streaming portfolio valuation and concentration analytics on PySpark."""

__version__ = "0.2.0"
