"""Readers and writers for Parquet tables, files with schema drift, JSON responses, the city list and reports."""
