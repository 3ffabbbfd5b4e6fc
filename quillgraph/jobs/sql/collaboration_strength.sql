WITH
-- include: network
, partners AS (
    SELECT author_id, other_id, sum(papers) AS papers, sum(citations) AS citations, coalesce(sum(weight), 0) AS tie
    FROM ties
    GROUP BY ALL
)
SELECT author_id, coalesce(sum(papers), 0)::BIGINT AS total_papers,
       coalesce(sum(citations), 0)::BIGINT AS total_citations,
       coalesce(sum(tie), 0) AS strength, first(other_id ORDER BY tie DESC, other_id) AS top_partner_id,
       max(tie) AS top_partner_weight
FROM people
LEFT JOIN partners USING (author_id)
GROUP BY author_id
