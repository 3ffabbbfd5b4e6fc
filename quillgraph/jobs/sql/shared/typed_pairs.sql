typed_pairs AS (
    SELECT *, CASE WHEN regexp_full_match(total_papers, '[0-9]{1,9}') THEN total_papers::BIGINT END AS papers,
           CASE WHEN regexp_full_match(total_citations, '[0-9]{1,9}') THEN total_citations::BIGINT END AS citations
    FROM named_pairs
)
