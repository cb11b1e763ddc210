WITH marked AS (
    SELECT *, ts - lag(ts) OVER log AS pause,
        CASE WHEN row_number() OVER log = 1 THEN 'first' WHEN batch_id = lag(batch_id) OVER log THEN 'retry'
            WHEN batch_id < lag(batch_id) OVER log THEN 'reset' END AS kind
    FROM $parsed_progress
    WHERE batch_id IS NOT NULL
    WINDOW log AS (PARTITION BY log_name ORDER BY line_no)
)
SELECT log_name, min(line_no) AS first_line, any_value(kind) AS start_kind, count(*) AS batches,
    first(batch_id ORDER BY line_no) AS first_batch_id, last(batch_id ORDER BY line_no) AS last_batch_id,
    coalesce(sum(num_input_rows), 0)::BIGINT AS total_rows, first(pause ORDER BY line_no) AS downtime_s
FROM (SELECT *, count(kind) OVER (PARTITION BY log_name ORDER BY line_no) AS run FROM marked)
GROUP BY log_name, run
