"""Health checks and maintenance for the claims table."""
