WITH records AS (
    SELECT 'table' AS store, event_ts::DATE AS record_day, false AS is_unreadable,
        coalesce(translate(trim(member_id, ' '), 'mbr', 'MBR') = 'MBR000000999', false) AS is_erased
    FROM claim_events
    UNION ALL
    SELECT 'dead_letter', dlq_ts::DATE, source_topic IS NULL,
        coalesce(regexp_matches(hex(raw_value), '^(..)*[46]D[46]2[57]2' || hex('000000999')), false)
    FROM dead_letters LEFT JOIN $readable_letters USING (dlq_offset)
)
SELECT store, record_day, count(*) AS records_before, count(*) FILTER (is_erased) AS erased,
    count(*) FILTER (NOT is_erased) AS records_after, count(*) FILTER (is_unreadable) AS unreadable
FROM records
GROUP BY ALL
