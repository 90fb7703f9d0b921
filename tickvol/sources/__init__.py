"""Readers, ingestion jobs, sinks and stored tables."""
