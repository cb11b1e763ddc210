WITH checked AS (FROM $checked_messages),
codes AS (
    SELECT unnest([
        'bad_magic_byte', 'schema_id_mismatch', 'avro_decode_failed', 'missing_claim_event_id', 'missing_claim_id',
        'missing_member_id', 'missing_provider_id', 'invalid_claim_status', 'invalid_claim_amount',
        'invalid_diagnosis_code', 'service_date_in_future', 'event_ts_in_future', 'any']) AS code
),
hits AS (SELECT unnest(string_split(errors || ',any', ',')) AS code, errors FROM checked WHERE errors <> '')
SELECT code, count(errors) AS records, count(errors) FILTER (errors NOT LIKE '%,%') AS sole_reason,
    count(errors) / (SELECT nullif(count(*), 0) FROM checked) AS share
FROM codes LEFT JOIN hits USING (code)
GROUP BY code
