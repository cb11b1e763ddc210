-- Every line with its JSON object as `body`, if it is one, and the fields that have the right type.
WITH lines AS (
    SELECT *, if(json_type(try_cast(line_text AS JSON)) = 'OBJECT', try_cast(line_text AS JSON), NULL) AS body
    FROM progress_lines
),
fields AS (
    SELECT *,
        [if(json_type(body, path) LIKE '%BIGINT', try_cast(json_extract_string(body, path) AS BIGINT), NULL)
            FOR path IN ['$.batch_id', '$.num_input_rows', '$.duration_ms.triggerExecution']] AS integers,
        [if(json_type(body, path) <> 'VARCHAR', try_cast(json_extract_string(body, path) AS DOUBLE), NULL)
            FOR path IN ['$.ts', '$.processed_rows_per_sec']] AS numbers
    FROM lines
)
SELECT log_name, line_no, line_text, body, integers[1] AS batch_id, integers[2] AS num_input_rows,
    integers[3] AS trigger_ms, if(isfinite(numbers[1]), numbers[1], NULL) AS ts,
    if(isfinite(numbers[2]), numbers[2], NULL) AS rate
FROM fields
