"""Ingestion of search API responses into the raw video table."""
