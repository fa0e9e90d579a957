"""Clickstream analytics on Spark: real-time serving tables, an event data lake, and historical reports."""

__version__ = "0.1.0"
