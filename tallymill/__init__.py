"""Batch and streaming analytics jobs for PySpark, and the skew-resistant operators they share."""

__version__ = "0.1.0"
