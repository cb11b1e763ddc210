SELECT member_id, service_date, sum(claim_amount) AS day_amount, sum(count(*)) OVER recent::BIGINT AS claims_30d,
    sum(day_amount) OVER recent AS amount_30d,
    sum(day_amount) OVER (PARTITION BY member_id, year(service_date) ORDER BY service_date) AS year_to_date
FROM $approved_claims
GROUP BY member_id, service_date
WINDOW recent AS (PARTITION BY member_id ORDER BY service_date RANGE INTERVAL 29 DAYS PRECEDING)
