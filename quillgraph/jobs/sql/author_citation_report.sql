WITH
-- include: screened_articles
, totals AS (
    SELECT researcher, count(*) AS papers, count(citations) AS cited_papers,
           sum(citations)::BIGINT AS total_citations, total_citations / cited_papers AS mean_citations
    FROM screened
    WHERE status = 'kept'
    GROUP BY researcher
)
SELECT *, if(cited_papers > 0, rank() OVER (ORDER BY total_citations DESC NULLS LAST), NULL) AS total_rank,
       if(cited_papers > 0, rank() OVER (ORDER BY mean_citations DESC NULLS LAST), NULL) AS mean_rank
FROM totals
