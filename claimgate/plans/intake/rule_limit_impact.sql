WITH trials AS (
    SELECT 'max_amount' AS setting, unnest([10000, 100000, 1000000, 10000000])::BIGINT AS limit_value
    UNION ALL
    SELECT 'max_skew_seconds', unnest([0, 60, 300, 3600, 86400])
),
judged AS (
    SELECT setting, limit_value, errors = '' AS passes, CASE setting
        WHEN 'max_amount' THEN errors IN ('', 'invalid_claim_amount')
            AND claim_amount > 0 AND claim_amount <= limit_value
        ELSE errors IN ('', 'event_ts_in_future')
            AND event_ts < TIMESTAMPTZ '2026-03-10 15:00:01+00' + to_seconds(limit_value) END AS would_pass
    FROM trials LEFT JOIN (SELECT DISTINCT *, $broken_rules AS errors FROM claim_intake) ON true
)
SELECT setting, limit_value, count(*) FILTER (would_pass) AS accepted,
    count(*) FILTER (would_pass AND NOT passes) AS newly_accepted,
    count(*) FILTER (passes AND NOT would_pass) AS newly_rejected
FROM judged
GROUP BY ALL
