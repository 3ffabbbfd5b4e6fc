WITH
-- include: mentions
, owners AS (SELECT row_no, name FROM listings JOIN cleaned ON raw_name = research_name),
present AS (
    SELECT * FROM (SELECT row_no, name FROM mentions UNION SELECT * FROM owners) SEMI JOIN clean_staff USING (name)
)
SELECT a.name AS name_a, b.name AS name_b, paper, max(coalesce(citations, 0)) AS citations,
       count(DISTINCT owners.name) AS profiles
FROM listings
JOIN owners USING (row_no)
JOIN present a USING (row_no)
JOIN present b USING (row_no)
WHERE a.name < b.name AND paper IS NOT NULL
GROUP BY ALL
