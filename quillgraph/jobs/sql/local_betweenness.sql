WITH
-- include: network
, open_wedges AS (
    SELECT a.author_id, 1 / count(*) OVER (PARTITION BY a.other_id, b.other_id) AS share
    FROM adjacent a
    JOIN adjacent b ON b.author_id = a.author_id AND b.other_id <> a.other_id
    ANTI JOIN adjacent c ON c.author_id = a.other_id AND c.other_id = b.other_id
)
SELECT author_id, author_name, coalesce(sum(share), 0) AS betweenness
FROM people
LEFT JOIN open_wedges USING (author_id)
GROUP BY ALL
