SELECT errors, base64(raw_value) AS raw_value_b64, kafka_partition, kafka_offset, 'claims.events' AS source_topic,
    TIMESTAMPTZ '2026-03-10 15:00:00+00' AS failed_at
FROM $checked_messages
WHERE errors <> ''
