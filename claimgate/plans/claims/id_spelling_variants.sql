WITH spellings AS (
    SELECT field_name, spelling, count(*) AS events,
        translate(trim(spelling, E' \t\r\n'), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS id
    FROM (UNPIVOT $clean_events ON claim_id, member_id, provider_id INTO NAME field_name VALUE spelling)
    GROUP BY ALL
)
SELECT field_name, spelling, events, first(spelling) OVER by_use AS usual_spelling,
    first(events) OVER by_use AS usual_events
FROM spellings
WINDOW by_use AS (PARTITION BY field_name, id ORDER BY events DESC, spelling)
QUALIFY spelling <> usual_spelling
