"""Ingestion of delivered files into the raw tables, with audit logging for each load."""
