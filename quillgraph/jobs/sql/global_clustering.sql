WITH
-- include: clustering
SELECT scope, count(*) AS vertices, (sum(c.triangles) // 3)::BIGINT AS triangles, avg(lcc_directed) AS mean_directed,
       avg(lcc_undirected) AS mean_undirected,
       coalesce(2 * sum(c.triangles) / nullif(sum(neighbors * (neighbors - 1)), 0), 0) AS transitivity
FROM clustering c
GROUP BY scope
