SELECT time_bucket(INTERVAL 15 MINUTES, kafka_ts) - to_minutes(minutes_before) AS window_start, count(*) AS messages,
    count(*) FILTER (errors <> '') AS rejected,
    count(*) FILTER (errors IN ('bad_magic_byte', 'schema_id_mismatch', 'avro_decode_failed')) AS envelope_rejected,
    rejected / messages AS rejected_share, messages >= 20 AND rejected * 10 > messages AS alert
FROM (SELECT kafka_ts, errors, unnest([0, 15, 30, 45]) AS minutes_before FROM $checked_messages)
GROUP BY window_start
