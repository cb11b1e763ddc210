WITH open_claims AS (
    SELECT provider_id, claim_amount,
        DATE '2026-03-10' - timezone('UTC', min(event_ts) OVER (PARTITION BY claim_id))::DATE AS age
    FROM $clean_events
    WHERE event_ts <= TIMESTAMPTZ '2026-03-10 15:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY event_ts DESC, claim_event_id DESC) = 1
        AND claim_status IN ('SUBMITTED', 'PENDING_REVIEW')
)
SELECT provider_id,
    CASE WHEN age <= 7 THEN '0-7' WHEN age <= 14 THEN '8-14' WHEN age <= 30 THEN '15-30' ELSE '31+' END AS age_band,
    count(*) AS open_claims, sum(claim_amount) AS open_amount, max(age)::INT AS oldest_days
FROM open_claims
GROUP BY ALL
