"""Schemas, readers, ingest checks and writers."""
