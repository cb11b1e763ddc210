-- The days of a table that had one file per day of ingestion, and that is small enough to compact to one file a day.
SELECT timezone('UTC', event_ts)::DATE AS event_day, count(*) AS row_count,
    count(DISTINCT claim_event_id) AS distinct_events, max(ingested_at) AS last_ingested_at,
    count(DISTINCT timezone('UTC', ingested_at)::DATE) AS files_before, 1 AS files_after
FROM claim_events
GROUP BY event_day
