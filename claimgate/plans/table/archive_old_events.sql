SELECT if(event_ts < TIMESTAMPTZ '2026-02-08 00:00:00+00', 'archive', 'live') AS tier, * EXCLUDE (place_of_service)
FROM $evolve_claims_table
