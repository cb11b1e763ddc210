WITH events AS (FROM $intake_events)
SELECT s.claim_event_id AS submission_id, s.claim_id, s.event_ts AS submitted_at, d.claim_event_id AS decision_id,
    d.event_ts AS decided_at,
    coalesce(d.claim_status, if(s.event_ts < TIMESTAMPTZ '2026-03-09 15:00:00+00', 'OVERDUE', 'WAITING')) AS outcome
FROM events s LEFT JOIN (FROM events WHERE claim_status IN ('APPROVED', 'DENIED')) d
    ON d.claim_id = s.claim_id AND d.event_ts BETWEEN s.event_ts AND s.event_ts + INTERVAL 24 HOURS
WHERE s.claim_status = 'SUBMITTED'
QUALIFY row_number() OVER (PARTITION BY s.claim_event_id ORDER BY d.event_ts, d.claim_event_id) = 1
