"""Cleaning, loading and analysis of mutual-fund data with Apache Spark."""

__version__ = "0.1.0"
