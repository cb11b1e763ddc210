SELECT kafka_partition, kafka_offset, dlq_offset, joined_codes AS old_errors, new_errors,
    CASE WHEN new_errors <> '' THEN 'rejected'
        WHEN EXISTS (FROM claim_events e WHERE e.claim_event_id = l.claim_event_id)
            OR dlq_offset > min(dlq_offset) OVER (PARTITION BY claim_event_id, new_errors) THEN 'duplicate'
        ELSE 'inserted' END AS outcome,
    if(new_errors = '', claim_event_id, NULL) AS claim_event_id
FROM (SELECT *, $pinned_errors AS new_errors FROM $decoded_letters) l
