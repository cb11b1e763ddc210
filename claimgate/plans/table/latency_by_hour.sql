WITH hours AS (
    SELECT time_bucket(INTERVAL 1 HOUR, ingested_at) AS hour_start, count(*) AS n,
        list_sort(list((floor(epoch(ingested_at)) - floor(epoch(event_ts)))::BIGINT)) AS latencies
    FROM claim_events
    WHERE event_ts IS NOT NULL
    GROUP BY ALL
)
SELECT hour_start, n AS row_count, latencies[ceil(50 * n / 100)::BIGINT] AS p50,
    latencies[ceil(95 * n / 100)::BIGINT] AS p95, latencies[ceil(99 * n / 100)::BIGINT] AS p99,
    latencies[n] AS max_latency, len([latency FOR latency IN latencies IF latency <= 30]) / n AS within_30s_share
FROM hours
