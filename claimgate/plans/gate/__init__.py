"""Batch jobs for the validation gate: checks, publishing and contract evolution."""
