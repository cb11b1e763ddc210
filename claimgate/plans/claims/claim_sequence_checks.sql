WITH claims AS (
    SELECT claim_id, count(*) AS events,
        min(event_ts) FILTER (claim_status = 'SUBMITTED') AS submitted_at,
        concat_ws(',',
            if(submitted_at IS NULL, 'never_submitted', NULL),
            if(min(event_ts) FILTER (claim_status IN ('APPROVED', 'DENIED')) < submitted_at,
                'decided_before_submission', NULL),
            if(timezone('UTC', submitted_at)::DATE < min(service_date), 'submitted_before_service', NULL),
            if(max(claim_amount) FILTER (claim_status = 'APPROVED')
                > max(claim_amount) FILTER (claim_status = 'SUBMITTED'), 'approved_above_billed', NULL),
            if(count(DISTINCT provider_id) > 1, 'provider_changed', NULL),
            if(count(DISTINCT (service_date, diagnosis_code)) > 1, 'service_changed', NULL)) AS errors
    FROM $clean_events
    GROUP BY claim_id
)
SELECT claim_id, events, errors FROM claims WHERE errors <> ''
