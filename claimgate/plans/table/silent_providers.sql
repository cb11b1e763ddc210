WITH providers AS (
    SELECT provider_id, count(*) AS events, max(ingested_at) AS last_ingested_at,
        (epoch_us(max(ingested_at)) - epoch_us(min(ingested_at))) / 3600e6 / (count(*) - 1) AS usual_gap_hours,
        (epoch_us((SELECT max(ingested_at) FROM $clean_events)) - epoch_us(max(ingested_at))) / 3600e6 AS silent_hours
    FROM $clean_events
    GROUP BY provider_id
    HAVING count(*) >= 10
)
SELECT *, silent_hours / usual_gap_hours AS missed_events
FROM providers
WHERE usual_gap_hours > 0 AND silent_hours / usual_gap_hours >= 5
