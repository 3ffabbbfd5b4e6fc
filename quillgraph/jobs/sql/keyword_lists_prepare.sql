SELECT title, keywords, list_filter(
    list_transform(string_split(keywords, ';'), lambda piece: regexp_replace(piece, '^[\s\v]+|[\s\v]+$', '', 'g')),
    lambda piece: piece <> ''
) AS keyword_list
FROM (SELECT DISTINCT title, keywords FROM repository_records WHERE keywords <> 'None')
