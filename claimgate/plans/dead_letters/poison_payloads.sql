SELECT sha256(raw_value) AS payload_sha256, octet_length(raw_value) AS payload_bytes, count(*) AS letters,
    min(failed_at) AS first_failed_at, max(failed_at) AS last_failed_at,
    coalesce(array_to_string(list_sort(list_distinct(flatten(list(codes)))), ','), '') AS codes
FROM $distinct_letters
WHERE raw_value IS NOT NULL
GROUP BY raw_value
HAVING count(*) > 1
