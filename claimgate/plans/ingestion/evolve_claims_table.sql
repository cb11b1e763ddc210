SELECT * EXCLUDE (kafka_ts), TIMESTAMPTZ '2026-03-10 15:00:00+00' AS ingested_at
FROM $intake_events ANTI JOIN claim_events USING (claim_event_id)
UNION ALL BY NAME
FROM claim_events
