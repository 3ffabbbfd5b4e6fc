members AS (
    SELECT 'full' AS scope, * FROM author_nodes
    UNION ALL
    SELECT 'internal', * FROM author_nodes WHERE job_title IS DISTINCT FROM 'Unkown'
),
scope_edges AS (
    SELECT a.scope, c.src_id, c.dst_id
    FROM collaborations c
    JOIN members a ON a.author_id = c.src_id
    JOIN members b ON b.author_id = c.dst_id AND b.scope = a.scope
)
