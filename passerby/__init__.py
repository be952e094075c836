"""Audience measurement for outdoor advertising screens, on Apache Spark."""

__version__ = "0.1.0"
