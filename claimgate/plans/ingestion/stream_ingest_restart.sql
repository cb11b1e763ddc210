SELECT 'table' AS sink, kafka_partition, kafka_offset, claim_event_id FROM claim_events
UNION ALL
SELECT 'table', kafka_partition, kafka_offset, claim_event_id FROM $batch_backfill_claims
UNION ALL
SELECT 'dead_letter', kafka_partition, kafka_offset, NULL FROM $stream_ingest_dead_letters
