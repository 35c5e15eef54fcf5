"""Spark jobs that ingest databases and spreadsheets from multiple hospitals into a single clinical data lake."""

__version__ = "0.1.0"
