"""Readers, declared schemas, ingest jobs and table writers."""
