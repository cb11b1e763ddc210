-- The first valid arrival of each event in the intake.
FROM claim_intake
WHERE $broken_rules = ''
QUALIFY row_number() OVER (PARTITION BY claim_event_id ORDER BY kafka_ts, kafka_partition, kafka_offset) = 1
