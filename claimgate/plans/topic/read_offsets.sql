-- The highest offset of each partition that reached the table or the dead letters.
SELECT kafka_partition, max(kafka_offset) AS read_offset
FROM (FROM claim_events UNION ALL BY NAME FROM $readable_letters WHERE source_topic = 'claims.events')
GROUP BY ALL
