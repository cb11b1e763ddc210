FROM claim_events
WHERE $broken_rules = ''
QUALIFY row_number() OVER (PARTITION BY claim_event_id ORDER BY ingested_at, kafka_partition, kafka_offset) = 1
