"""Spark jobs for the quarterly, year-to-date expense filings of health-plan operators."""

__version__ = "0.1.0"
