WITH fields AS (
    SELECT column_name AS field_name, column_type = 'VARCHAR' AS is_text
    FROM (DESCRIBE claim_intake)
    WHERE column_name NOT LIKE 'kafka%'
),
cells AS (
    FROM (
        SELECT COLUMNS(* EXCLUDE (claim_amount))::VARCHAR, if(claim_amount = 0, '0', claim_amount::VARCHAR) AS claim_amount,
            1 AS present
        FROM claim_intake)
    UNPIVOT INCLUDE NULLS (cell FOR field_name IN (COLUMNS(* EXCLUDE (present))))
)
SELECT field_name, count(present) AS row_count, count(present) - count(cell) AS null_count,
    count(DISTINCT cell) AS distinct_count,
    if(is_text, count(*) FILTER (regexp_full_match(cell, ' *')), NULL) AS blank_count,
    if(is_text, count(*) FILTER (trim(cell, ' ') NOT IN ('', cell)), NULL) AS padded_count,
    if(is_text, count(*) FILTER (regexp_matches(cell, '[^\x00-\x7F]')), NULL) AS non_ascii_count,
    if(is_text, max(length(cell)), NULL) AS max_length
FROM fields LEFT JOIN cells USING (field_name)
GROUP BY field_name, is_text
