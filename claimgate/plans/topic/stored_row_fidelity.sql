WITH compared AS (
    SELECT kafka_partition, kafka_offset, decode_error,
        concat_ws(',',
            if(e.claim_event_id IS DISTINCT FROM m.claim_event_id, 'claim_event_id', NULL),
            if(e.claim_id IS DISTINCT FROM m.claim_id, 'claim_id', NULL),
            if(e.member_id IS DISTINCT FROM m.member_id, 'member_id', NULL),
            if(e.provider_id IS DISTINCT FROM m.provider_id, 'provider_id', NULL),
            if(e.claim_status IS DISTINCT FROM m.claim_status, 'claim_status', NULL),
            if(e.claim_amount IS DISTINCT FROM m.claim_amount, 'claim_amount', NULL),
            if(e.diagnosis_code IS DISTINCT FROM m.diagnosis_code, 'diagnosis_code', NULL),
            if(e.service_date IS DISTINCT FROM m.service_date, 'service_date', NULL),
            if(e.event_ts IS DISTINCT FROM m.event_ts, 'event_ts', NULL)) AS differing
    FROM claim_events e JOIN $decoded_messages m USING (kafka_partition, kafka_offset)
)
SELECT kafka_partition,
    CASE WHEN decode_error IS NOT NULL THEN 'undecodable'
        WHEN differing = '' THEN 'faithful'
        ELSE 'altered' END AS finding,
    if(decode_error IS NULL, nullif(differing, ''), NULL) AS differing_fields,
    count(*) AS row_count, min(kafka_offset) AS first_offset
FROM compared
GROUP BY ALL
