"""Readers and writers for source tables, datasets, uploads, databases, persisted tables and reports."""
