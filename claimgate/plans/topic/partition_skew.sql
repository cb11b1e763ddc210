WITH top_keys AS (
    SELECT kafka_partition, msg_key AS top_key, count(*) AS top_messages
    FROM claim_messages
    WHERE msg_key IS NOT NULL
    GROUP BY kafka_partition, msg_key
    QUALIFY row_number() OVER (PARTITION BY kafka_partition ORDER BY top_messages DESC, msg_key) = 1
)
SELECT kafka_partition, count(*) AS messages, coalesce(sum(octet_length(raw_value)), 0)::BIGINT AS value_bytes,
    count(*) - count(msg_key) AS unkeyed, count(DISTINCT msg_key) AS distinct_keys, top_key,
    top_messages / count(*) AS top_key_share, count(*) / avg(count(*)) OVER () AS load_ratio
FROM claim_messages LEFT JOIN top_keys USING (kafka_partition)
GROUP BY kafka_partition, top_key, top_messages
