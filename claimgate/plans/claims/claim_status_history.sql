WITH marked AS (
    SELECT *, claim_status IS DISTINCT FROM
        lag(claim_status) OVER (PARTITION BY claim_id ORDER BY event_ts, claim_event_id) AS changes
    FROM $clean_events
),
numbered AS (
    SELECT *, count(*) FILTER (changes) OVER (PARTITION BY claim_id ORDER BY event_ts, claim_event_id)::INT AS period_no
    FROM marked
)
SELECT claim_id, period_no, claim_status, min(event_ts) AS valid_from,
    lead(valid_from) OVER (PARTITION BY claim_id ORDER BY period_no) AS valid_to, count(*) AS events,
    last(claim_amount ORDER BY event_ts, claim_event_id) AS claim_amount
FROM numbered
GROUP BY claim_id, period_no, claim_status
