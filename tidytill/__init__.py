"""Cleaning and analysis of messy retail orders on Apache Spark."""

__version__ = "0.1.0"
