"""Ingestion of observation deliveries, the map extract, database tables and training datasets."""
