WITH timings AS (
    SELECT log_name, phase.key AS phase, try_cast(phase.value AS BIGINT) AS ms
    FROM $parsed_progress, json_each(body, '$.duration_ms') phase
    WHERE num_input_rows > 0 AND json_type(body, '$.duration_ms') = 'OBJECT' AND phase.type LIKE '%BIGINT'
)
SELECT log_name, phase, count(*) AS batches, sum(ms)::BIGINT AS total_ms, max(ms) AS max_ms, median(ms) AS median_ms,
    total_ms / nullif(max(total_ms) FILTER (phase = 'triggerExecution') OVER (PARTITION BY log_name), 0) AS share
FROM timings
GROUP BY log_name, phase
