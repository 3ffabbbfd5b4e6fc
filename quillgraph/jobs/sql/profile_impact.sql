WITH
-- include: current_visits
SELECT research_name, count(*) AS papers, sum(citations)::BIGINT AS total_citations, avg(citations) AS mean_citations,
       max(citations) AS max_citations, count(*) FILTER (citations >= place) AS h_index
FROM (SELECT *, row_number() OVER (PARTITION BY research_name ORDER BY citations DESC) AS place FROM current_visits)
GROUP BY research_name
