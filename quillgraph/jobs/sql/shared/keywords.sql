keyword_uses AS (
    SELECT DISTINCT research_name, id_code, title, keywords,
           research_name IN (SELECT trim(researcher, ' ') FROM staff) AS of_staff,
           lower(trim(regexp_replace(piece, '[ \t\n\v\f\r]+', ' ', 'g'), ' ')) AS keyword
    FROM (SELECT *, unnest(string_split(keywords, ';')) AS piece FROM repository_records WHERE keywords <> 'None')
    WHERE keyword <> ''
)
