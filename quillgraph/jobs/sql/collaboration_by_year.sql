WITH
-- include: mentions
, dated AS (SELECT DISTINCT year, row_no, name FROM mentions JOIN listings USING (row_no) WHERE year IS NOT NULL),
couples AS (
    SELECT year, year = min(year) OVER (PARTITION BY name_a, name_b) AS is_new,
           name_a IN (FROM clean_staff) AND name_b IN (FROM clean_staff) AS of_staff
    FROM (
        SELECT DISTINCT year, a.name AS name_a, b.name AS name_b
        FROM dated a
        JOIN dated b USING (year, row_no)
        WHERE a.name < b.name
    )
)
SELECT year AS pub_year, authors, count(is_new) AS pairs, count(*) FILTER (is_new) AS new_pairs,
       count(*) FILTER (of_staff) AS staff_pairs
FROM (SELECT year, count(DISTINCT name) AS authors FROM dated GROUP BY year)
LEFT JOIN couples USING (year)
GROUP BY ALL
