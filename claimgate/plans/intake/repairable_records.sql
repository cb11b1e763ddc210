WITH rejected AS (
    SELECT DISTINCT *, $broken_rules AS errors, claim_status AS sent_status, diagnosis_code AS sent_code,
        'abcdefghijklmnopqrstuvwxyz０１２３４５６７８９ ' AS wrong, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789_' AS proper
    FROM claim_intake
    WHERE errors <> ''
),
respelled AS (
    SELECT * REPLACE (
        translate(trim(sent_status, E' \t\r\n'), wrong, proper) AS claim_status,
        regexp_replace(translate(trim(sent_code, E' \t\r\n'), wrong, proper), '^([A-Z][0-9]{2})([0-9A-Z])', '\1.\2')
            AS diagnosis_code)
    FROM rejected
)
SELECT kafka_partition, kafka_offset, claim_event_id, errors, sent_status, claim_status, sent_code, diagnosis_code
FROM respelled
WHERE $broken_rules = ''
