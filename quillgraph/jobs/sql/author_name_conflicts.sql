SELECT *, replace(lower(trim(author_name, ' ')), '''', '’') AS name_key,
       count(*) OVER (PARTITION BY name_key) AS group_size, min(author_id) OVER (PARTITION BY name_key) AS first_id,
       count(*) OVER (PARTITION BY author_name) > 1 AS breaks_constraint
FROM author_nodes
WHERE author_name IS NOT NULL
QUALIFY group_size > 1
