-- Every readable letter with its fields, retried copies included.
WITH bodies AS (
    SELECT dlq_offset, try_cast(letter AS JSON) AS body,
        regexp_replace(body ->> 'raw_value_b64', '[\r\n]', '', 'g') AS b64
    FROM dead_letters
),
fields AS (
    SELECT body, b64, dlq_offset, body ->> 'source_topic' AS source_topic,
        try_cast(body ->> 'kafka_partition' AS INT) AS kafka_partition,
        try_cast(body ->> 'kafka_offset' AS BIGINT) AS kafka_offset,
        json_extract_string(body, '$.errors[*]') AS codes, try(from_base64(b64)) AS raw_value,
        try_cast(body ->> 'failed_at' AS TIMESTAMPTZ) AS failed_at
    FROM bodies
)
SELECT * EXCLUDE (body, b64)
FROM fields
WHERE json_type(body, 'errors') = 'ARRAY' AND list_has_all(['VARCHAR'], json_type(body, '$.errors[*]'))
    AND json_type(body, 'source_topic') = 'VARCHAR'
    AND json_type(body, 'kafka_partition') LIKE '%BIGINT' AND kafka_partition IS NOT NULL
    AND json_type(body, 'kafka_offset') LIKE '%BIGINT' AND kafka_offset IS NOT NULL
    AND regexp_full_match(body ->> 'failed_at', '.+T.+(Z|[+-][\d:]+)') AND failed_at IS NOT NULL
    AND (b64 IS NULL OR json_type(body, 'raw_value_b64') = 'VARCHAR'
        AND regexp_full_match(b64, '([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?'))
