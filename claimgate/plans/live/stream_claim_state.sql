SELECT claim_id, claim_status, claim_amount, claim_event_id AS last_event_id, event_ts AS last_event_ts,
    count(*) OVER claim AS events, bool_or(claim_status = 'DENIED') OVER claim AS ever_denied,
    min(event_ts) FILTER (claim_status = 'SUBMITTED') OVER claim AS submitted_at
FROM $topic_events
WINDOW claim AS (PARTITION BY claim_id)
QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY event_ts DESC, claim_event_id DESC) = 1
