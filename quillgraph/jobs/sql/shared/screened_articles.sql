owners AS (
    SELECT profile_author, arg_min(trim(entry, ' '), place) AS researcher
    FROM (
        SELECT profile_author, unnest(string_split(profile_author, ', ')) AS entry,
               generate_subscripts(string_split(profile_author, ', '), 1) AS place
        FROM scraped_articles
    )
    WHERE trim(entry, ' ') IN (SELECT trim(researcher, ' ') FROM staff)
    GROUP BY profile_author
),
screened AS (
    SELECT *, CASE WHEN regexp_full_match(citation, '[0-9]{1,9}') THEN citation::BIGINT END AS citations,
           CASE
               WHEN researcher IS NULL THEN 'bad_author'
               WHEN pub_date IS NULL OR pub_date IN ('85', '1963', '1976', '1978', '2022') THEN 'bad_year'
               WHEN citation IS NULL OR NOT regexp_full_match(citation, 'Unknown|[0-9]{1,9}') THEN 'bad_citation'
               WHEN publisher IS NULL OR contains(publisher, 'Ã') OR contains(publisher, 'â€') THEN 'bad_publisher'
               ELSE 'kept'
           END AS status
    FROM scraped_articles
    LEFT JOIN owners USING (profile_author)
)
