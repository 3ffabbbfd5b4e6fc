-- include: listings
, entries AS (
    SELECT row_no, unnest(string_split(author_list, ', ')) AS raw_name,
           generate_subscripts(string_split(author_list, ', '), 1) - 1 AS place
    FROM listings
),
spellings AS (
    SELECT raw_name, coalesce(array_to_string(list_transform(
        regexp_extract_all(replace(trim(raw_name, ' '), '''', '’'), '\pL+|\PL+'),
        lambda run: if(regexp_matches(run, '\pL'), upper(run[1]) || lower(run[2:]), run)
    ), ''), '') AS spelling
    FROM (SELECT raw_name FROM entries UNION SELECT research_name FROM listings UNION SELECT researcher FROM staff)
),
resolved AS (
    SELECT raw_name, author IS NOT NULL AS via_alias, coalesce(author, spelling) AS name,
           string_split(name, ' ')[-1] AS surname
    FROM spellings
    LEFT JOIN (
        SELECT trim(alias_name, ' ') AS spelling, arg_max(trim(author_name, ' '), alias_no) AS author
        FROM author_aliases
        GROUP BY ALL
    ) USING (spelling)
),
cleaned AS (
    SELECT raw_name, via_alias, if(
        lower(surname[:2]) = 'mc', name[:length(name) - length(surname) + 2] || upper(surname[3]) || surname[4:], name
    ) AS name
    FROM resolved
),
clean_staff AS (SELECT DISTINCT name FROM staff JOIN cleaned ON raw_name = researcher WHERE name <> ''),
mentions AS (SELECT * FROM entries JOIN cleaned USING (raw_name) WHERE name <> '')
