WITH steps AS (
    SELECT lag(claim_status, 1, 'START') OVER claim AS from_status, claim_status AS to_status,
        (epoch_us(event_ts) - epoch_us(lag(event_ts) OVER claim)) / 3.6e9 AS hours
    FROM $clean_events
    WINDOW claim AS (PARTITION BY claim_id ORDER BY event_ts, claim_event_id)
)
SELECT from_status, to_status, count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS share, avg(hours) AS mean_hours
FROM steps
GROUP BY from_status, to_status
