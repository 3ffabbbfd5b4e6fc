-- include: scopes
, stored AS (SELECT DISTINCT * FROM scope_edges WHERE src_id <> dst_id),
joined AS (SELECT * FROM stored UNION SELECT scope, dst_id, src_id FROM stored),
closed AS (
    SELECT a.scope, a.src_id AS author_id, count(*) AS joined_pairs, count(s.scope) AS stored_pairs
    FROM joined a
    JOIN joined b ON b.scope = a.scope AND b.src_id = a.src_id
    JOIN joined c ON c.scope = a.scope AND c.src_id = a.dst_id AND c.dst_id = b.dst_id
    LEFT JOIN stored s ON s.scope = c.scope AND s.src_id = c.src_id AND s.dst_id = c.dst_id
    GROUP BY ALL
),
clustering AS (
    SELECT scope, author_id, author_name, coalesce(n, 0) AS neighbors,
           coalesce(joined_pairs // 2, 0) AS triangles,
           coalesce(stored_pairs / (n * (n - 1)), 0) AS lcc_directed,
           coalesce(joined_pairs / (n * (n - 1)), 0) AS lcc_undirected
    FROM members
    LEFT JOIN (SELECT scope, src_id AS author_id, count(*) AS n FROM joined GROUP BY ALL) USING (scope, author_id)
    LEFT JOIN closed USING (scope, author_id)
)
