"""Statistical models of claims and providers."""
