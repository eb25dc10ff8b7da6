"""Ingestion queries that turn captured responses into ticks, messages and rejected records."""
