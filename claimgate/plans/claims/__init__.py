"""Claim, member and provider analytics built on the stored events."""
