coded AS (
    SELECT * EXCLUDE (first_id), dense_rank() OVER (ORDER BY first_id) - 1 AS job_title_num
    FROM (SELECT *, min(author_id) OVER (PARTITION BY job_title) AS first_id FROM author_nodes)
)
