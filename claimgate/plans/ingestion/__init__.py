"""Entry points for the ingest job and batch loads."""
