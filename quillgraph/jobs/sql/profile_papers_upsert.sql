WITH
-- include: listings
SELECT research_name, paper, first(citations ORDER BY scraped_at DESC, citations DESC NULLS LAST) AS citations,
       max(scraped_at) AS scraped_at, min(loaded_on) AS first_loaded_on, max(loaded_on) AS last_loaded_on
FROM listings
WHERE paper IS NOT NULL
GROUP BY research_name, paper
