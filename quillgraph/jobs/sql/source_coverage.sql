WITH papers AS (
    SELECT replace(lower(trim(research_name, ' ')), '''', '’') AS person,
           rtrim(ltrim(lower(title), ' '), ' .') AS paper,
           bool_or(on_profile) AS listed, bool_or(NOT on_profile) AS deposited
    FROM (
        SELECT research_name, title, true AS on_profile FROM profile_papers
        UNION ALL
        SELECT research_name, title, false FROM repository_records
    )
    GROUP BY ALL
)
SELECT person, count(*) FILTER (listed AND deposited) AS in_both, count(*) FILTER (NOT deposited) AS profile_only,
       count(*) FILTER (NOT listed) AS repository_only, in_both / nullif(in_both + profile_only, 0) AS deposited_share
FROM papers
WHERE person <> '' AND paper <> ''
GROUP BY person
