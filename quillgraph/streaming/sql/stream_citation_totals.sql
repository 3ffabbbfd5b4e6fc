WITH
-- include: current_visits
SELECT research_name, count(*) AS papers, sum(citations)::BIGINT AS total_citations, max(scraped_at) AS last_scraped_at
FROM current_visits
GROUP BY research_name
