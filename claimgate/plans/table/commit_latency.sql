WITH days AS (
    SELECT timezone('UTC', ingested_at)::DATE AS ingest_day, count(committed_at) AS committed_rows,
        count(*) - count(committed_at) AS uncommitted_rows,
        avg(epoch_us(committed_at) - epoch_us(ingested_at)) / 1e6 AS mean_write_s,
        list_sort(list((floor(epoch(committed_at)) - floor(epoch(event_ts)))::BIGINT), 'ASC', 'NULLS LAST') AS latencies
    FROM claim_events ASOF LEFT JOIN table_commits ON ingested_at <= committed_at
    WHERE event_ts IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (latencies), latencies[ceil(50 * committed_rows / 100)::BIGINT] AS p50,
    latencies[ceil(95 * committed_rows / 100)::BIGINT] AS p95
FROM days
