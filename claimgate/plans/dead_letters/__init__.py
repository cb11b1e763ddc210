"""Dead-letter queue (DLQ) reporting and recovery."""
