SELECT provider_id,
    count(*) FILTER (schema_version = 1) AS old_messages, count(*) FILTER (schema_version = 2) AS current_messages,
    max(kafka_ts) FILTER (schema_version = 1) AS last_old_at,
    min(kafka_ts) FILTER (schema_version = 2) AS first_current_at,
    CASE WHEN current_messages = 0 THEN 'not_started'
        WHEN old_messages = 0 OR last_old_at < first_current_at THEN 'upgraded'
        ELSE 'mixed' END AS standing
FROM $decoded_messages
WHERE trim(provider_id, ' ') <> ''
GROUP BY provider_id
