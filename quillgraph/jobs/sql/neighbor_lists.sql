WITH
-- include: network
SELECT author_id, count(other_id) AS neighbors,
       coalesce(list(other_id ORDER BY other_id) FILTER (n > 0), []) AS neighbor_ids,
       coalesce(list(n ORDER BY other_id) FILTER (n > 0), []) AS edge_counts
FROM people
LEFT JOIN (SELECT author_id, other_id, count(*) AS n FROM ties GROUP BY ALL) USING (author_id)
GROUP BY author_id
