WITH lists AS (
    SELECT author_list, lower(author_list) AS lowered,
           list_transform(string_split(author_list, ', '), lambda entry: trim(entry, ' ')) AS entries
    FROM profile_papers
)
SELECT name AS researcher, count(*) FILTER (list_contains(entries, name)) AS entry_rows,
       count(*) FILTER (contains(author_list, name)) AS substring_rows, count(author_list) AS any_case_rows
FROM (SELECT DISTINCT trim(researcher, ' ') AS name FROM staff)
LEFT JOIN lists ON contains(lowered, lower(name))
WHERE name <> ''
GROUP BY name
