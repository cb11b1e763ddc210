FROM $clean_events
QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY event_ts DESC, claim_event_id DESC) = 1
    AND claim_status = 'APPROVED'
