WITH checked AS (
    SELECT if(trim(provider_id, ' ') <> '', provider_id, '') AS provider, $broken_rules AS errors
    FROM (SELECT DISTINCT * FROM claim_intake)
),
top_codes AS (
    SELECT provider, code, count(*) AS code_records
    FROM (SELECT provider, unnest(string_split(errors, ',')) AS code FROM checked WHERE errors <> '')
    GROUP BY provider, code
    QUALIFY row_number() OVER (PARTITION BY provider ORDER BY code_records DESC, list_position([
        'missing_claim_event_id', 'missing_claim_id', 'missing_member_id', 'missing_provider_id',
        'invalid_claim_status', 'invalid_claim_amount', 'invalid_diagnosis_code', 'service_date_in_future',
        'event_ts_in_future'], code)) = 1
)
SELECT provider AS provider_id, count(*) AS records, count(*) FILTER (errors <> '') AS rejected,
    rejected / records AS rejected_share, code AS top_code, coalesce(code_records, 0) AS top_code_records
FROM checked LEFT JOIN top_codes USING (provider)
GROUP BY provider, code, code_records
