"""Tidemart: a real-time e-commerce data warehouse built on PySpark."""

__version__ = "0.1.0"
