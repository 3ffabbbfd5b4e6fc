WITH ids AS (
    SELECT 'authors' AS graph, author_id AS id FROM author_nodes
    UNION ALL
    SELECT 'keywords', keyword_id FROM keyword_nodes
),
links AS (
    SELECT 'authors' AS graph, src_id AS a, dst_id AS b, papers IS NULL OR citations IS NULL AS lacks
    FROM collaborations
    UNION ALL
    SELECT 'keywords', keyword_1, keyword_2, shared_papers IS NULL FROM keyword_links
),
sound AS (
    SELECT l.*
    FROM links l
    JOIN ids x ON x.graph = l.graph AND x.id = l.a
    JOIN ids y ON y.graph = l.graph AND y.id = l.b
),
couples AS (
    SELECT graph, count(*) AS n, count(DISTINCT a) AS ways
    FROM sound
    WHERE a <> b
    GROUP BY graph, least(a, b), greatest(a, b)
),
isolated AS (SELECT * FROM ids EXCEPT SELECT graph, unnest([a, b]) FROM sound)
SELECT name AS graph,
       (SELECT count(*) FROM ids WHERE graph = name) AS vertices,
       (SELECT count(*) FROM links WHERE graph = name) AS edge_rows,
       (SELECT count(*) FROM (FROM links EXCEPT ALL FROM sound) WHERE graph = name) AS dangling_rows,
       (SELECT count(*) FROM sound WHERE graph = name AND a = b) AS self_rows,
       (SELECT count(*) FROM sound WHERE graph = name AND a > b) AS reversed_rows,
       (SELECT count(*) FROM sound WHERE graph = name AND lacks) AS null_count_rows,
       (SELECT count(*) FROM couples WHERE graph = name) AS pairs,
       (SELECT count(*) FROM couples WHERE graph = name AND n > 1) AS parallel_pairs,
       (SELECT count(*) FROM couples WHERE graph = name AND ways > 1) AS two_way_pairs,
       (SELECT count(*) FROM isolated WHERE graph = name) AS isolated_vertices
FROM (VALUES ('authors'), ('keywords')) names(name)
