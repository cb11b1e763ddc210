SELECT claim_id, first(claim_id) OVER service AS original_claim_id, claim_amount,
    claim_amount = first(claim_amount) OVER service AS same_amount,
    (epoch_us(event_ts) - epoch_us(first(event_ts) OVER service)) / 3.6e9 AS hours_after
FROM $submissions
WINDOW service AS (PARTITION BY member_id, provider_id, service_date, diagnosis_code ORDER BY event_ts, claim_id)
QUALIFY row_number() OVER service > 1
