WITH leads AS (
    SELECT provider_id, date_diff('second', date_trunc('second', kafka_ts), date_trunc('second', event_ts)) AS lead
    FROM $decoded_messages
    WHERE trim(provider_id, ' ') <> ''
)
SELECT provider_id, count(*) AS messages, count(*) FILTER (lead > 0) AS ahead,
    count(*) FILTER (lead > 300) AS beyond_tolerance, median(lead) FILTER (lead > 0) AS median_lead_s,
    max(lead) AS max_lead_s
FROM leads
GROUP BY provider_id
HAVING ahead > 0
