"""Exchange-rate feed ingestion and rate tables."""
