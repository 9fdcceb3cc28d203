"""Batch jobs that modify tables: ingestion, loading and maintenance."""
