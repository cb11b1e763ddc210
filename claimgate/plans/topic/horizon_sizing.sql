WITH resent AS (
    SELECT greatest(0, timezone('UTC', kafka_ts)::DATE - timezone('UTC', first(event_ts) OVER copies)::DATE)::INT
        AS horizon_days
    FROM $checked_messages
    WHERE errors = ''
    WINDOW copies AS (PARTITION BY claim_event_id ORDER BY kafka_ts, kafka_partition, kafka_offset)
    QUALIFY row_number() OVER copies > 1
)
SELECT horizon_days, count(*) AS repeats,
    (SELECT count(*) FROM resent longer WHERE longer.horizon_days > resent.horizon_days) AS missed,
    sum(count(*)) OVER (ORDER BY horizon_days) / sum(count(*)) OVER () AS caught_share
FROM resent
GROUP BY horizon_days
