WITH
-- include: network
, ends AS (
    SELECT coalesce(a.job_title, '(none)') AS title_a, coalesce(b.job_title, '(none)') AS title_b,
           count(*) OVER (PARTITION BY title_a) AS ends_a, count(*) OVER (PARTITION BY title_b) AS ends_b,
           count(*) OVER () / 2 AS m, if(title_a = title_b, 2, 1) AS times_seen
    FROM adjacent
    JOIN people a ON a.author_id = adjacent.author_id
    JOIN people b ON b.author_id = other_id
)
SELECT title_a, title_b, count(*) // times_seen AS edges, count(*) / times_seen / m AS share,
       ends_a * ends_b / (2 * m) / times_seen AS expected_edges
FROM ends
WHERE title_a <= title_b
GROUP BY title_a, title_b, ends_a, ends_b, m, times_seen
