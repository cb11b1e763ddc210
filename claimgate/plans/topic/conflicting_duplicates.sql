WITH accepted AS (
    SELECT *, to_json({
        claim_id: claim_id, member_id: member_id, provider_id: provider_id, claim_status: claim_status,
        claim_amount: claim_amount, diagnosis_code: diagnosis_code, service_date: service_date,
        event_ts: epoch_us(event_ts), place_of_service: place_of_service}) AS content
    FROM $checked_messages
    WHERE errors = ''
),
events AS (
    SELECT claim_event_id, count(*) AS copies, list(DISTINCT content) AS contents,
        min({ts: kafka_ts, kafka_partition: kafka_partition, kafka_offset: kafka_offset}) AS arrival
    FROM accepted
    GROUP BY ALL
)
SELECT claim_event_id, copies, len(contents) AS variants,
    array_to_string([
        field FOR field IN json_keys(contents[1])
        IF list_unique([coalesce(json_extract(content, field)::VARCHAR, 'null') FOR content IN contents]) > 1
    ], ',') AS differing_fields,
    arrival.kafka_partition, arrival.kafka_offset
FROM events
WHERE variants > 1
