FROM $stream_ingest_claims ANTI JOIN claim_events USING (claim_event_id)
