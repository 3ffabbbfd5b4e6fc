SELECT author_name, row_number() OVER (ORDER BY author_name) - 1 AS author_id, coalesce((
    SELECT arg_max(job_title, staff_no) FILTER (job_title IS NOT NULL)
    FROM staff
    WHERE replace(lower(trim(researcher, ' ')), '''', '’') = replace(lower(trim(author_name, ' ')), '''', '’')
), 'Unkown') AS job_title
FROM (SELECT name1 AS author_name FROM named_pairs UNION SELECT name2 FROM named_pairs)
WHERE author_name IS NOT NULL
