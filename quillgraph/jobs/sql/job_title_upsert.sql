WITH listed AS (
    SELECT trim(researcher, ' ') AS name, replace(lower(name), '''', '’') AS name_key, job_title AS title
    FROM staff
    WHERE job_title IS NOT NULL
    QUALIFY staff_no = max(staff_no) OVER (PARTITION BY name_key)
),
known AS (SELECT *, replace(lower(trim(author_name, ' ')), '''', '’') AS name_key FROM author_nodes)
SELECT author_id, author_name, coalesce(title, known.job_title) AS job_title,
       if(title IS NOT NULL AND title IS DISTINCT FROM known.job_title, 'updated', 'unchanged') AS outcome
FROM known
LEFT JOIN listed USING (name_key)
UNION ALL
SELECT (SELECT coalesce(max(author_id), -1) FROM known) + row_number() OVER (ORDER BY name), name, title, 'inserted'
FROM listed
ANTI JOIN known USING (name_key)
