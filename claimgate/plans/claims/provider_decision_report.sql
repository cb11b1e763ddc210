WITH events AS (FROM $clean_events),
claims AS (
    SELECT s.claim_id, s.provider_id, s.claim_amount, d.claim_status AS decision, d.event_ts AS decided_at,
        d.claim_event_id AS decision_id, (epoch_us(d.event_ts) - epoch_us(s.event_ts)) / 3.6e9 AS hours
    FROM $submissions s LEFT JOIN (FROM events WHERE claim_status IN ('APPROVED', 'DENIED')) d
        ON d.claim_id = s.claim_id AND d.event_ts >= s.event_ts
    QUALIFY row_number() OVER (PARTITION BY s.claim_id ORDER BY d.event_ts, d.claim_event_id) = 1
)
SELECT provider_id, count(*) AS claims, sum(claim_amount) AS submitted_amount, count(decision) AS decided,
    count(*) FILTER (decision = 'DENIED') AS denied, denied / nullif(decided, 0) AS denial_rate,
    count(*) FILTER (decision = 'DENIED' AND EXISTS (
        FROM events e
        WHERE e.claim_id = claims.claim_id AND e.claim_status = 'APPROVED'
            AND (e.event_ts, e.claim_event_id) > (decided_at, decision_id))) AS overturned,
    median(hours) AS median_hours
FROM claims
GROUP BY provider_id
