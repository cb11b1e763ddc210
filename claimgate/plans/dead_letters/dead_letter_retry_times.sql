WITH early AS (
    SELECT *, greatest(timezone('UTC', service_date::TIMESTAMP), date_trunc('second', event_ts) - INTERVAL 300 SECOND)
        AS ready_at
    FROM $decoded_letters
    WHERE regexp_full_match($pinned_errors, '(service_date_in_future)?,?(event_ts_in_future)?')
)
SELECT kafka_partition, kafka_offset, claim_event_id, failed_at, ready_at,
    ready_at <= TIMESTAMPTZ '2026-03-10 15:00:00+00' AS is_ready
FROM early
WHERE ready_at > failed_at
