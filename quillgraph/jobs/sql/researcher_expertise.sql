WITH
-- include: keywords
, usage AS (
    SELECT research_name, keyword, count(DISTINCT [title, keywords]) AS papers,
           count(*) OVER (PARTITION BY keyword) AS researchers
    FROM keyword_uses
    WHERE of_staff
    GROUP BY research_name, keyword
)
SELECT research_name,
       (row_number() OVER (PARTITION BY research_name ORDER BY papers DESC, researchers, keyword))::INT AS place,
       keyword, papers, researchers
FROM usage
QUALIFY place <= 5
