SELECT log_name, count(*) AS batches,
    if(count(DISTINCT num_input_rows) > 1, regr_intercept(trigger_ms, num_input_rows), NULL) AS fixed_ms,
    if(count(DISTINCT num_input_rows) > 1, regr_slope(trigger_ms, num_input_rows), NULL) AS ms_per_row,
    if(fixed_ms IS NOT NULL AND count(DISTINCT trigger_ms) > 1, regr_r2(trigger_ms, num_input_rows), NULL) AS r_squared,
    if(ms_per_row > 0, (5000 - fixed_ms) / ms_per_row, NULL) AS rows_per_trigger
FROM $parsed_progress
WHERE num_input_rows > 0 AND trigger_ms IS NOT NULL
GROUP BY log_name
