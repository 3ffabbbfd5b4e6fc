WITH
-- include: listings
, counted AS (
    SELECT *, count(*) OVER (PARTITION BY paper, title) AS title_rows,
           count(venue) OVER (PARTITION BY paper, venue) AS venue_rows
    FROM listings
    WHERE paper IS NOT NULL
)
SELECT paper, first(title ORDER BY title_rows DESC, title) AS title,
       first(venue ORDER BY venue_rows DESC, venue) AS venue,
       min(year) AS first_year, max(citations) AS citations, count(*) AS listings,
       list_sort(list(DISTINCT research_name)) AS profiles
FROM counted
GROUP BY paper
