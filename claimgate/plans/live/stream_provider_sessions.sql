WITH records AS (
    SELECT *, $broken_rules = '' AS valid,
        kafka_ts > lag(kafka_ts) OVER (PARTITION BY provider_id ORDER BY kafka_ts) + INTERVAL 30 MINUTES AS after_pause
    FROM (SELECT DISTINCT * FROM claim_intake)
    WHERE trim(provider_id, ' ') <> ''
)
SELECT provider_id, min(kafka_ts) AS session_start, max(kafka_ts) AS session_end, count(*) AS records,
    count(*) FILTER (NOT valid) AS rejected, coalesce(sum(claim_amount) FILTER (valid), 0) AS accepted_amount
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY provider_id ORDER BY kafka_ts) AS upload FROM records)
GROUP BY provider_id, upload
