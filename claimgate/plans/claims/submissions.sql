FROM $clean_events
WHERE claim_status = 'SUBMITTED'
QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY event_ts, claim_event_id) = 1
