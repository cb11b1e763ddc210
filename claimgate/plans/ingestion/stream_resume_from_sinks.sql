WITH starts AS (
    SELECT kafka_partition, coalesce(read_offset + 1, min(kafka_offset)) AS start_offset
    FROM claim_messages LEFT JOIN $read_offsets USING (kafka_partition)
    GROUP BY kafka_partition, read_offset
),
backlog AS (
    SELECT kafka_partition, errors, claim_amount, errors = ''
        AND NOT EXISTS (FROM claim_events e WHERE e.claim_event_id = m.claim_event_id)
        AND row_number() OVER (
            PARTITION BY claim_event_id, errors ORDER BY kafka_ts, kafka_partition, kafka_offset) = 1 AS is_new
    FROM $checked_messages m JOIN starts USING (kafka_partition)
    WHERE kafka_offset >= start_offset
)
SELECT kafka_partition, start_offset, count(errors) AS messages, count(*) FILTER (is_new) AS inserted,
    count(*) FILTER (errors = '' AND NOT is_new) AS repeats, count(*) FILTER (errors <> '') AS rejected,
    coalesce(sum(claim_amount) FILTER (is_new), 0) AS inserted_amount
FROM starts LEFT JOIN backlog USING (kafka_partition)
GROUP BY ALL
