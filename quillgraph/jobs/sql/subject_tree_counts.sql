WITH paths AS (
    SELECT id_code, 'subject' AS tree, trim(unnest(string_split(subjects, '. ')), ' ') AS path FROM repository_records
    UNION ALL
    SELECT id_code, 'faculty', trim(unnest(string_split(faculties, '. ')), ' ') FROM repository_records
),
parts AS (
    SELECT id_code, tree, string_split(path, ' > ') AS levels, generate_subscripts(levels, 1)::INT AS depth
    FROM paths
    WHERE id_code IS NOT NULL AND path NOT IN ('', 'UNSPECIFIED')
)
SELECT tree, array_to_string(levels[:depth], ' > ') AS node, depth, count(DISTINCT id_code) AS deposits
FROM parts
GROUP BY ALL
