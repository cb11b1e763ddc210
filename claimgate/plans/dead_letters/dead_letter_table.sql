SELECT source_topic, kafka_partition, kafka_offset, dlq_offset, joined_codes AS errors, hex(raw_value) AS raw_hex,
    failed_at, copies
FROM $distinct_letters
