SELECT kafka_partition, read_offset, max(kafka_offset) AS end_offset, count(*) FILTER (pending) AS pending_messages,
    coalesce(sum(octet_length(raw_value)) FILTER (pending), 0)::BIGINT AS pending_bytes,
    floor((epoch_us(TIMESTAMPTZ '2026-03-10 15:00:00+00') - epoch_us(min(kafka_ts) FILTER (pending))) / 1e6)::BIGINT
        AS lag_seconds
FROM (
    SELECT *, coalesce(kafka_offset > read_offset, true) AS pending
    FROM claim_messages LEFT JOIN $read_offsets USING (kafka_partition))
GROUP BY ALL
