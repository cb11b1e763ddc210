WITH claims AS (
    SELECT *, date_trunc('month', service_date)::DATE AS service_month, left(diagnosis_code, 1) AS diagnosis_letter
    FROM $approved_claims
)
SELECT (3 - grouping(service_month) - grouping(diagnosis_letter) - grouping(diagnosis_code))::INT AS detail,
    service_month, diagnosis_letter, diagnosis_code, count(*) AS claims, count(DISTINCT member_id) AS members,
    sum(claim_amount) AS approved_amount
FROM claims
GROUP BY ROLLUP (service_month, diagnosis_letter, diagnosis_code)
HAVING count(*) > 0
