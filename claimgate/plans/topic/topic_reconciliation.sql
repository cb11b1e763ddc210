WITH stored AS (SELECT kafka_partition, kafka_offset, count(*) AS copies FROM claim_events GROUP BY ALL),
letters AS (SELECT kafka_partition, kafka_offset, dlq_offset FROM $distinct_letters WHERE source_topic = 'claims.events')
SELECT kafka_partition, kafka_offset,
    CASE WHEN copies > 0 THEN 'stored'
        WHEN dlq_offset IS NOT NULL THEN 'dead_lettered'
        WHEN coalesce(kafka_offset > read_offset, true) THEN 'pending'
        WHEN claim_event_id IN (SELECT claim_event_id FROM claim_events) THEN 'repeat'
        ELSE 'lost' END AS outcome,
    coalesce(copies, 0) AS stored_rows
FROM $decoded_messages
LEFT JOIN stored USING (kafka_partition, kafka_offset)
LEFT JOIN letters USING (kafka_partition, kafka_offset)
LEFT JOIN $read_offsets USING (kafka_partition)
