WITH hours AS (
    SELECT to_timestamp(floor(epoch(expires_at) / 3600) * 3600) AS expiry_hour, count(*) AS messages,
        floor((epoch_us(min(expires_at)) - epoch_us(TIMESTAMPTZ '2026-03-10 15:00:00+00')) / 1e6)::BIGINT
            AS seconds_left
    FROM (SELECT *, kafka_ts + INTERVAL 168 HOURS AS expires_at FROM claim_messages)
    LEFT JOIN $read_offsets USING (kafka_partition)
    WHERE coalesce(kafka_offset > read_offset, true)
    GROUP BY ALL
)
SELECT expiry_hour, messages, (sum(messages) OVER (ORDER BY expiry_hour))::BIGINT AS messages_by_then, seconds_left,
    if(seconds_left > 0, messages_by_then / seconds_left, NULL) AS needed_rate
FROM hours
