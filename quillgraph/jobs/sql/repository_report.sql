WITH kept AS (
    SELECT research_name AS researcher, nullif(subjects, 'UNSPECIFIED') AS subject,
           nullif(faculties, 'UNSPECIFIED') AS faculty
    FROM repository_records
    WHERE title IS NOT NULL AND research_name IN (SELECT trim(staff.researcher, ' ') FROM staff)
)
SELECT section, row_number() OVER (PARTITION BY section ORDER BY count(*) DESC, label) AS place,
       label, count(*) AS records
FROM kept UNPIVOT (label FOR section IN (researcher, subject, faculty))
GROUP BY section, label
QUALIFY section = 'researcher' OR place <= if(section = 'subject', 20, 10)
