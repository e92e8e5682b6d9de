"""Incremental, idempotent ingestion of landed downloads into the raw lake."""
