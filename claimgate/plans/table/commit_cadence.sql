SELECT timezone('UTC', committed_at)::DATE AS commit_day, count(*) AS commits,
    count(*) FILTER (coalesce(added_records, 0) = 0) AS empty_commits,
    coalesce(sum(added_records), 0)::BIGINT AS records, coalesce(sum(added_files), 0)::BIGINT AS files,
    records / nullif(files, 0) AS records_per_file, max(gap) / 1e6 AS longest_gap_s
FROM (
    SELECT *, epoch_us(committed_at) - epoch_us(lag(committed_at) OVER (ORDER BY committed_at, snapshot_id)) AS gap
    FROM table_commits)
GROUP BY commit_day
