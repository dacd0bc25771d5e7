"""Spark jobs that turn manually recorded wrestling results into clean, linked tables."""

__version__ = "0.1.0"
