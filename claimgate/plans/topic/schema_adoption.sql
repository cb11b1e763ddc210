WITH registered AS (SELECT subject, schema_version, (entry ->> 'id')::BIGINT AS schema_id FROM contract_registry),
versions AS (FROM registered WHERE subject = 'claims.events-value'),
counts AS (
    SELECT time_bucket(INTERVAL 1 HOUR, kafka_ts) AS hour_start,
        if(octet_length(raw_value) > 5 AND hex(raw_value) LIKE '00%',
            ('0x' || substr(hex(raw_value), 3, 8))::BIGINT, -1) AS schema_id,
        count(*) AS messages
    FROM claim_messages
    GROUP BY ALL
)
SELECT hour_start, schema_id, schema_version,
    CASE WHEN schema_id = -1 THEN 'unframed'
        WHEN schema_version = (SELECT max(schema_version) FROM versions) THEN 'latest'
        WHEN schema_version IS NOT NULL THEN 'older'
        WHEN schema_id IN (SELECT schema_id FROM registered) THEN 'foreign'
        ELSE 'unknown' END AS standing,
    messages, messages / sum(messages) OVER (PARTITION BY hour_start) AS share
FROM counts LEFT JOIN versions USING (schema_id)
