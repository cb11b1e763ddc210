"""Reports on the Kafka topic: completeness, traffic and duplicates."""
