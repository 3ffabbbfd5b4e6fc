WITH
-- include: network
, near AS (SELECT * FROM adjacent UNION ALL SELECT author_id, author_id FROM people)
SELECT a.author_id, count(DISTINCT a.other_id) - 1 AS neighbors, count(DISTINCT b.other_id) AS ball_vertices,
       count(DISTINCT list_sort([b.author_id, b.other_id])) FILTER (b.author_id <> b.other_id) AS ball_edges
FROM near a
JOIN near b ON b.author_id = a.other_id
GROUP BY a.author_id
