SELECT claim_event_id, claim_id, member_id, provider_id, claim_status, claim_amount, diagnosis_code, service_date,
    event_ts, place_of_service, kafka_partition, kafka_offset, TIMESTAMPTZ '2026-03-10 15:00:00+00' AS ingested_at
FROM $decoded_messages
WHERE decode_error IS NULL AND $broken_rules = ''
    AND schema_version = if(kafka_ts < TIMESTAMPTZ '2026-03-05 00:00:00+00', 1, 2)
QUALIFY row_number() OVER (PARTITION BY claim_event_id ORDER BY kafka_ts, kafka_partition, kafka_offset) = 1
