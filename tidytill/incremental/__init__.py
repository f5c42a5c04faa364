"""Incremental updates that merge new records into stored clean tables and reports without a full rebuild."""
