-- An expression: the codes of the business rules that a record breaks at 2026-03-10 15:00:00 UTC.
concat_ws(',',
    if(trim(claim_event_id, ' ') <> '', NULL, 'missing_claim_event_id'),
    if(trim(claim_id, ' ') <> '', NULL, 'missing_claim_id'),
    if(trim(member_id, ' ') <> '', NULL, 'missing_member_id'),
    if(trim(provider_id, ' ') <> '', NULL, 'missing_provider_id'),
    if(claim_status IN ('SUBMITTED', 'APPROVED', 'DENIED', 'PENDING_REVIEW'), NULL, 'invalid_claim_status'),
    if(claim_amount > 0 AND claim_amount <= 1000000, NULL, 'invalid_claim_amount'),
    if(regexp_full_match(diagnosis_code, '[A-Z][0-9]{2}(\.[0-9A-Z]{1,4})?'), NULL, 'invalid_diagnosis_code'),
    if(service_date <= DATE '2026-03-10', NULL, 'service_date_in_future'),
    if(event_ts < TIMESTAMPTZ '2026-03-10 15:05:01+00', NULL, 'event_ts_in_future'))
