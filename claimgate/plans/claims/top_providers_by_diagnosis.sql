SELECT diagnosis_code,
    row_number() OVER (PARTITION BY diagnosis_code ORDER BY count(*) DESC, provider_id)::INT AS provider_rank,
    provider_id, count(*) AS claims, sum(claim_amount) AS approved_amount,
    approved_amount / sum(approved_amount) OVER (PARTITION BY diagnosis_code) AS amount_share
FROM $approved_claims
GROUP BY diagnosis_code, provider_id
QUALIFY provider_rank <= 5
