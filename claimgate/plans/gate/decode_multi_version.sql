SELECT * EXCLUDE (msg_key, raw_value, kafka_ts, magic_ok, schema_id) FROM $decoded_messages
