WITH
-- include: network
SELECT author_id, author_name, count(*) AS total_degree, count(DISTINCT nullif(other_id, author_id)) AS partners
FROM people
JOIN (SELECT unnest([src_id, dst_id]) AS author_id, unnest([dst_id, src_id]) AS other_id FROM edges) USING (author_id)
GROUP BY ALL
