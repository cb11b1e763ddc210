WITH RECURSIVE
commits AS MATERIALIZED (FROM table_commits),
rooted AS (
    SELECT snapshot_id, parent_id, committed_at, snapshot_id AS root_id, 0::BIGINT AS depth,
        coalesce(added_records, 0) AS total_records
    FROM commits child
    WHERE NOT EXISTS (FROM commits WHERE snapshot_id = child.parent_id)
    UNION ALL
    SELECT child.snapshot_id, child.parent_id, child.committed_at, root_id, depth + 1,
        total_records + coalesce(added_records, 0)
    FROM rooted JOIN commits child ON child.parent_id = rooted.snapshot_id
),
live(id) AS (
    SELECT arg_max(snapshot_id, (committed_at, snapshot_id)) FROM rooted GROUP BY root_id
    UNION ALL
    SELECT parent_id FROM live JOIN commits ON snapshot_id = id WHERE parent_id IS NOT NULL
)
SELECT snapshot_id, root_id, depth, total_records,
    if(root_id IS NULL, NULL, snapshot_id NOT IN (SELECT id FROM live)) AS abandoned
FROM commits LEFT JOIN rooted USING (snapshot_id)
