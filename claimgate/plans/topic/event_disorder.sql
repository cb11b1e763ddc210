WITH events AS (FROM $topic_events),
measured AS (
    SELECT (epoch_us(kafka_ts) - epoch_us(event_ts)) / 1e6 AS delay, EXISTS (
        FROM events other
        WHERE other.claim_id = e.claim_id AND other.event_ts > e.event_ts
            AND (other.kafka_ts, other.kafka_partition, other.kafka_offset)
                < (e.kafka_ts, e.kafka_partition, e.kafka_offset)) AS is_overtaken
    FROM events e
)
SELECT CASE WHEN delay < 0 THEN 'early' WHEN delay < 60 THEN 'minute' WHEN delay < 3600 THEN 'hour'
        WHEN delay < 86400 THEN 'day' WHEN delay < 259200 THEN 'three_days' ELSE 'older' END AS delay_band,
    count(*) AS events, count(*) FILTER (is_overtaken) AS overtaken, count(*) / sum(count(*)) OVER () AS share
FROM measured
GROUP BY delay_band
