WITH history AS (FROM $clean_events),
events AS (
    SELECT false AS is_new, * FROM history
    UNION ALL BY NAME
    SELECT true AS is_new, * FROM $intake_events ANTI JOIN history USING (claim_event_id)
)
SELECT claim_id, member_id, provider_id, claim_status, claim_amount, claim_event_id AS last_event_id,
    event_ts AS last_event_ts, min(event_ts) OVER claim AS first_event_ts, count(*) OVER claim AS events,
    CASE WHEN bool_and(is_new) OVER claim THEN 'inserted' WHEN bool_or(is_new) OVER claim THEN 'updated'
        ELSE 'unchanged' END AS change_kind
FROM events
WINDOW claim AS (PARTITION BY claim_id)
QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY event_ts DESC, claim_event_id DESC) = 1
