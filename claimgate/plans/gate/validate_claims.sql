SELECT kafka_partition, kafka_offset, claim_event_id, $broken_rules AS errors FROM claim_intake
