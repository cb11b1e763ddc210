SELECT * EXCLUDE (place_of_service, kafka_ts), TIMESTAMPTZ '2026-03-10 15:00:00+00' AS ingested_at
FROM $intake_events
ANTI JOIN (FROM claim_events WHERE event_ts >= TIMESTAMPTZ '2026-03-07 00:00:00+00') USING (claim_event_id)
