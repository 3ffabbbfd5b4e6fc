WITH all_rows AS (
    SELECT 'scraped_articles' AS table_name, title, profile_author AS owner, to_json(t) AS whole FROM scraped_articles t
    UNION ALL
    SELECT 'profile_papers', title, research_name, to_json(t) FROM profile_papers t
    UNION ALL
    SELECT 'repository_records', title, research_name, to_json(t) FROM repository_records t
),
described AS (
    SELECT *, count(DISTINCT owner) OVER (PARTITION BY table_name, paper) AS owners
    FROM (SELECT *, nullif(lower(trim(title, ' ')), '') AS paper, [title] AS boxed_title FROM all_rows)
)
SELECT table_name, count(whole) AS row_count, count(DISTINCT whole) AS distinct_rows,
       count(DISTINCT boxed_title) AS distinct_titles, row_count - distinct_titles AS surplus_rows,
       count(DISTINCT paper) AS papers, count(DISTINCT paper) FILTER (owners > 1) AS shared_papers
FROM (VALUES ('scraped_articles'), ('profile_papers'), ('repository_records')) names(table_name)
LEFT JOIN described USING (table_name)
GROUP BY table_name
