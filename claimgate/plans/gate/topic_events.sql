-- The first accepted arrival of each event in the topic.
FROM $checked_messages
WHERE errors = ''
QUALIFY row_number() OVER (PARTITION BY claim_event_id ORDER BY kafka_ts, kafka_partition, kafka_offset) = 1
