WITH entries AS (
    SELECT right(entry, 19) AS orcid, trim(regexp_replace(left(entry, -28), '^, ', ''), ' ') AS spelling
    FROM (
        SELECT unnest(regexp_extract_all(authors_with_orcid, '(?s).*?, ORCID: (?:[0-9]{4}-){3}[0-9]{3}[0-9X]')) AS entry
        FROM repository_records
    )
)
SELECT orcid, spelling, count(*) AS mentions,
       first_value(spelling) OVER (PARTITION BY orcid ORDER BY count(*) DESC, spelling) AS preferred,
       count(*) OVER (PARTITION BY orcid) AS spellings
FROM entries
WHERE spelling <> ''
GROUP BY orcid, spelling
