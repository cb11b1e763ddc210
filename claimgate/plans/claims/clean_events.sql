-- The first write of each event, among complete rows with a plausible amount.
FROM claim_events
WHERE COLUMNS(*) IS NOT NULL AND claim_amount > 0 AND claim_amount <= 1000000
QUALIFY row_number() OVER (PARTITION BY claim_event_id ORDER BY ingested_at, kafka_partition, kafka_offset) = 1
