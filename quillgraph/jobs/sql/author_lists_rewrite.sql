WITH
-- include: mentions
, rewritten AS (
    SELECT row_no, string_agg(name, ', ' ORDER BY place) AS names, list(place::INT ORDER BY place) AS places
    FROM (SELECT * FROM mentions QUALIFY place = min(place) OVER (PARTITION BY row_no, lower(name)))
    GROUP BY row_no
)
SELECT research_name, title, scraped_at, if(author_list IS NULL, NULL, coalesce(names, '')) AS authors,
       if(author_list IS NULL, NULL, coalesce(places, [])) AS first_places
FROM listings
LEFT JOIN rewritten USING (row_no)
