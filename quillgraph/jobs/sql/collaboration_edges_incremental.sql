WITH
-- include: mentions
, per_paper AS (
    SELECT a.name AS name_a, b.name AS name_b, paper, max(coalesce(citations, 0)) AS best,
           max(coalesce(citations, 0)) FILTER (loaded_on < DATE '2021-10-01') AS base_best
    FROM listings
    JOIN mentions a USING (row_no)
    JOIN mentions b USING (row_no)
    WHERE a.name < b.name AND paper IS NOT NULL
    GROUP BY ALL
)
SELECT name_a, name_b, count(*) AS papers, sum(best)::BIGINT AS citations,
       CASE
           WHEN count(base_best) = 0 THEN 'inserted'
           WHEN count(base_best) = count(*) AND sum(base_best) = sum(best) THEN 'unchanged'
           ELSE 'updated'
       END AS outcome
FROM per_paper
GROUP BY name_a, name_b
