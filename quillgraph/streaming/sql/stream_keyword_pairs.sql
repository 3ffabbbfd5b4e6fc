WITH
-- include: keywords
, held AS (SELECT DISTINCT [title, keywords] AS paper, keyword FROM keyword_uses)
SELECT a.keyword AS keyword_a, b.keyword AS keyword_b, count(*) AS shared_papers
FROM held a
JOIN held b ON b.paper = a.paper AND a.keyword < b.keyword
GROUP BY ALL
