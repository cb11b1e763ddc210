WITH claims AS (
    SELECT date_trunc('week', service_date)::DATE AS service_week, claim_amount,
        (greatest(0, timezone('UTC', ingested_at)::DATE - service_date) // 7)::INT AS lag_weeks
    FROM $clean_events
    QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY ingested_at, event_ts, claim_event_id) = 1
)
SELECT service_week, lag_weeks, count(*) AS claims, sum(claim_amount) AS amount,
    sum(amount) OVER (PARTITION BY service_week ORDER BY lag_weeks) AS cumulative_amount,
    cumulative_amount / sum(amount) OVER (PARTITION BY service_week) AS reported_share
FROM claims
GROUP BY service_week, lag_weeks
