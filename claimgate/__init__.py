"""Validation, deduplication, ingestion and analysis of health insurance claim events on Apache Spark."""

__version__ = "0.1.0"
