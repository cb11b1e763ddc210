SELECT kafka_partition, lag(kafka_offset) OVER offsets + 1 AS first_missing, kafka_offset - 1 AS last_missing,
    last_missing - first_missing + 1 AS missing, lag(kafka_ts) OVER offsets AS before_ts, kafka_ts AS after_ts
FROM claim_messages
WINDOW offsets AS (PARTITION BY kafka_partition ORDER BY kafka_offset)
QUALIFY missing > 0
