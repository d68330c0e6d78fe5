"""Batch and streaming analytics for product catalogues, on Apache Spark."""

__version__ = "0.1.0"
