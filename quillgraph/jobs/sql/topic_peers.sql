WITH
-- include: keywords
, owned AS (
    SELECT research_name AS name, keyword, count(*) OVER (PARTITION BY research_name) AS size
    FROM keyword_uses
    WHERE of_staff
    GROUP BY research_name, keyword
),
peers AS (
    SELECT a.name AS name_a, b.name AS name_b, count(*) AS shared_keywords,
           count(*) / (a.size + b.size - count(*)) AS jaccard
    FROM owned a
    JOIN owned b ON a.keyword = b.keyword AND a.name < b.name
    GROUP BY a.name, b.name, a.size, b.size
    HAVING jaccard >= 0.3
)
SELECT *, (
    SELECT count(DISTINCT id_code)
    FROM repository_records a
    JOIN repository_records b USING (id_code)
    WHERE a.research_name = name_a AND b.research_name = name_b
) AS shared_deposits
FROM peers
