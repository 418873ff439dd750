"""Marketplace analytics on PySpark: a tested star schema, its metrics, and answer grading."""

__version__ = "0.1.0"
