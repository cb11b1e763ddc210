WITH checked AS (SELECT *, $broken_rules = '' AS valid FROM claim_intake),
sorted AS (
    SELECT *, row_number() OVER (
        PARTITION BY claim_event_id, valid ORDER BY kafka_ts, kafka_partition, kafka_offset) AS copy_no
    FROM checked
)
SELECT CASE WHEN NOT valid THEN 'rejected' WHEN copy_no = 1 THEN 'stored' ELSE 'repeat' END AS outcome,
    if(valid, claim_status, 'ANY') AS claim_status, count(*) AS records,
    sum(claim_amount) FILTER (valid) AS total_amount
FROM sorted
GROUP BY 1, 2
