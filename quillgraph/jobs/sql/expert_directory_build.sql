WITH
-- include: keywords
, cited AS (
    SELECT rtrim(ltrim(lower(title), ' '), ' .') AS paper,
           max(CASE WHEN regexp_full_match(citation_count, '[0-9]{1,9}') THEN citation_count::BIGINT END) AS citations
    FROM profile_papers
    GROUP BY paper
),
written AS (
    SELECT DISTINCT keyword, research_name, rtrim(ltrim(lower(title), ' '), ' .') AS paper
    FROM keyword_uses
    WHERE of_staff AND paper <> ''
),
experts AS (
    SELECT keyword, research_name, count(*) AS papers, coalesce(sum(citations), 0)::BIGINT AS citations,
           count(*) OVER (PARTITION BY keyword) AS researchers
    FROM written LEFT JOIN cited USING (paper)
    GROUP BY keyword, research_name
),
titles AS (
    SELECT trim(researcher, ' ') AS research_name, arg_max(job_title, staff_no) AS job_title FROM staff GROUP BY 1
)
SELECT keyword,
       (row_number() OVER (PARTITION BY keyword ORDER BY citations DESC, papers DESC, research_name))::INT AS place,
       research_name, job_title, papers, citations, researchers
FROM experts JOIN titles USING (research_name)
QUALIFY place <= 3
