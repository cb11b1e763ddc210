SELECT kafka_partition, kafka_offset, magic_ok, schema_id, errors FROM $checked_messages
