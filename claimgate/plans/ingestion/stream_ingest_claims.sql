SELECT claim_event_id, claim_id, member_id, provider_id, claim_status, claim_amount, diagnosis_code, service_date,
    event_ts, kafka_partition, kafka_offset, TIMESTAMPTZ '2026-03-10 15:00:00+00' AS ingested_at
FROM $topic_events
