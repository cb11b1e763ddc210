WITH dated AS (
    SELECT *, timezone('UTC', failed_at)::DATE AS failed_day,
        count(*) OVER (PARTITION BY failed_day, source_topic) AS day_letters
    FROM $distinct_letters
),
counts AS (
    SELECT failed_day, source_topic, code, count(*) AS letters, count(*) / max(day_letters) AS share
    FROM (SELECT *, unnest(list_distinct(codes)) AS code FROM dated)
    GROUP BY ALL
)
SELECT today.*, today.letters - coalesce(earlier.letters, 0) AS day_change
FROM counts today LEFT JOIN counts earlier
    ON earlier.failed_day = today.failed_day - 1 AND earlier.source_topic = today.source_topic
    AND earlier.code = today.code
