"""Audited ingestion, a star schema, quality checks and reports for a chain of sleep clinics."""

__version__ = "0.1.0"
