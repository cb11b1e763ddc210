WITH encoded AS (FROM $distinct_letters WHERE source_topic = 'claims.events') FROM $decoded_records
