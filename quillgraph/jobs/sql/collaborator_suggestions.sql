WITH
-- include: network
, of_staff AS (SELECT * FROM adjacent JOIN people USING (author_id) WHERE is_internal)
SELECT a.author_id, (row_number() OVER (PARTITION BY a.author_id ORDER BY count(*) DESC, b.author_id))::INT AS place,
       b.author_id AS candidate_id, b.author_name AS candidate_name, count(*) AS common_neighbors
FROM of_staff a
JOIN of_staff b ON b.other_id = a.other_id AND b.author_id <> a.author_id
ANTI JOIN adjacent c ON c.author_id = a.author_id AND c.other_id = b.author_id
GROUP BY a.author_id, b.author_id, b.author_name
HAVING count(*) >= 2
QUALIFY place <= 5
