SELECT claim_id, count(DISTINCT kafka_partition) AS partitions, count(*) AS messages,
    count(*) FILTER (msg_key IS DISTINCT FROM member_id) AS wrongly_keyed,
    CASE WHEN count(DISTINCT member_id) > 1 THEN 'member_changed' WHEN wrongly_keyed > 0 THEN 'wrong_key'
        ELSE 'partitioner' END AS cause
FROM $checked_messages
WHERE errors = ''
GROUP BY claim_id
HAVING partitions > 1
