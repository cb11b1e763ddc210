WITH first_writes AS (
    FROM claim_events
    QUALIFY row_number() OVER (PARTITION BY claim_event_id ORDER BY ingested_at, kafka_partition, kafka_offset) = 1
),
compared AS (
    SELECT new.claim_amount,
        if(old.claim_event_id IS NULL, NULL, concat_ws(',',
            if(new.claim_id = old.claim_id, NULL, 'claim_id'),
            if(new.member_id = old.member_id, NULL, 'member_id'),
            if(new.provider_id = old.provider_id, NULL, 'provider_id'),
            if(new.claim_status = old.claim_status, NULL, 'claim_status'),
            if(new.claim_amount = old.claim_amount, NULL, 'claim_amount'),
            if(new.diagnosis_code = old.diagnosis_code, NULL, 'diagnosis_code'),
            if(new.service_date = old.service_date, NULL, 'service_date'),
            if(new.event_ts = old.event_ts, NULL, 'event_ts'))) AS differing_fields
    FROM $intake_events new LEFT JOIN first_writes old ON new.claim_event_id = old.claim_event_id
)
SELECT CASE WHEN differing_fields IS NULL THEN 'new' WHEN differing_fields = '' THEN 'identical' ELSE 'changed' END
        AS outcome,
    nullif(differing_fields, '') AS differing_fields, count(*) AS events, sum(claim_amount) AS total_amount
FROM compared
GROUP BY ALL
