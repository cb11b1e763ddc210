SELECT *, coalesce(array_to_string(codes, ','), '') AS joined_codes, count(*) OVER source AS copies
FROM $readable_letters
WINDOW source AS (PARTITION BY source_topic, kafka_partition, kafka_offset)
QUALIFY dlq_offset = min(dlq_offset) OVER source
