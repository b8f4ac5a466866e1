"""Analytics and models for 30-day hospital readmissions, on Apache Spark."""

__version__ = "0.1.0"
