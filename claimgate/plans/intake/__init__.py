"""Data quality reports for an unvalidated feed."""
