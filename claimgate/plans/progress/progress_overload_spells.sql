WITH batches AS (
    SELECT *, coalesce(trigger_ms > 5000, false) AS slow,
        count(*) FILTER (NOT slow) OVER (PARTITION BY log_name ORDER BY line_no) AS spell
    FROM $parsed_progress
    WHERE body IS NOT NULL
)
SELECT log_name, min(line_no) AS first_line, max(line_no) AS last_line, count(*) AS batches,
    coalesce(sum(num_input_rows), 0)::BIGINT AS total_rows, count(*) FILTER (num_input_rows >= 50000) AS capped_batches,
    sum(trigger_ms - 5000)::BIGINT AS overrun_ms
FROM batches
WHERE slow
GROUP BY log_name, spell
HAVING count(*) >= 3
