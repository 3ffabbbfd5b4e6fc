listings AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_no, nullif(lower(trim(title, ' ')), '') AS paper,
           CASE WHEN regexp_full_match(citation_count, '[0-9]{1,9}') THEN citation_count::BIGINT END AS citations,
           CASE WHEN regexp_full_match(pub_year, '[0-9]{4}') THEN pub_year::INT END AS year
    FROM profile_papers
)
