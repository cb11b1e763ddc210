WITH numbered AS (
    SELECT *, timezone('UTC', event_ts)::DATE AS event_day, timezone('UTC', ingested_at)::DATE - event_day AS days_late,
        row_number() OVER (PARTITION BY claim_event_id ORDER BY ingested_at, kafka_partition, kafka_offset) AS copy_no
    FROM claim_events
)
SELECT event_day, count(*) AS row_count, count(*) - count(claim_event_id) AS null_ids,
    count(claim_event_id) FILTER (copy_no > 1) AS surplus_rows, count(*) FILTER (days_late > 0) AS late_rows,
    count(*) FILTER (days_late > 3) AS beyond_horizon_rows, count(*) FILTER (event_ts > ingested_at) AS early_rows
FROM numbered
GROUP BY ALL
