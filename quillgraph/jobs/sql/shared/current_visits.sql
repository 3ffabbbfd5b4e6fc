-- include: listings
, current_visits AS (
    SELECT research_name, paper, scraped_at, coalesce(citations, 0) AS citations
    FROM listings
    WHERE paper IS NOT NULL
    WINDOW latest_first AS (PARTITION BY research_name, paper ORDER BY scraped_at DESC, citations DESC NULLS LAST)
    QUALIFY row_number() OVER latest_first = 1
)
