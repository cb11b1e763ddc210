SELECT time_bucket(INTERVAL 1 HOUR, event_ts) AS hour_start, claim_status, count(*) AS events,
    sum(claim_amount) AS total_amount, max(claim_amount) AS max_amount
FROM $intake_events
GROUP BY ALL
