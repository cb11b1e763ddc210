SELECT dlq_offset, letter, codes IS NOT NULL AS readable,
    if(readable, coalesce(array_to_string(codes, ','), ''), NULL) AS errors,
    source_topic, kafka_partition, kafka_offset, failed_at
FROM dead_letters LEFT JOIN $readable_letters USING (dlq_offset)
ORDER BY dlq_offset
LIMIT 5
