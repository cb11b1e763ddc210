WITH sides AS (SELECT false AS is_new, * FROM $clean_events UNION ALL BY NAME SELECT true AS is_new, * FROM $intake_events),
buckets AS (
    SELECT is_new, unnest(['status', 'diagnosis', 'amount']) AS feature, unnest([
        claim_status, left(diagnosis_code, 1),
        list_max([bound FOR bound IN [0, 10, 100, 1000, 10000] IF bound <= claim_amount])::VARCHAR]) AS bucket
    FROM sides
),
shares AS (
    SELECT feature, bucket, count(*) FILTER (NOT is_new) AS stored_count, count(*) FILTER (is_new) AS new_count,
        (stored_count + 1) / sum(stored_count + 1) OVER (PARTITION BY feature) AS p,
        (new_count + 1) / sum(new_count + 1) OVER (PARTITION BY feature) AS q
    FROM buckets
    GROUP BY feature, bucket
)
SELECT feature, bucket, stored_count, new_count, (q - p) * ln(q / p) AS drift FROM shares
