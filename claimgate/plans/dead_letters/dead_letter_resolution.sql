WITH letters AS (
    SELECT kafka_partition, kafka_offset, failed_at,
        if(trim(claim_event_id, ' ') <> '', claim_event_id, NULL) AS claim_event_id
    FROM $decoded_letters
),
first_writes AS (SELECT claim_event_id, min(ingested_at) AS stored_at FROM claim_events GROUP BY ALL)
SELECT kafka_partition, kafka_offset, claim_event_id,
    CASE WHEN claim_event_id IS NULL THEN 'unidentified' WHEN stored_at IS NULL THEN 'open'
        WHEN stored_at > failed_at THEN 'corrected' ELSE 'already_stored' END AS resolution,
    stored_at,
    if(stored_at > failed_at, (epoch_us(stored_at) - epoch_us(failed_at)) // 1000000, NULL) AS seconds_to_fix
FROM letters LEFT JOIN first_writes USING (claim_event_id)
