WITH winners AS (
    SELECT trim(a.alias_name, ' ') AS alias_name, arg_max(trim(a.author_name, ' '), alias_no) AS author_name,
           count(*) AS entries, count(DISTINCT trim(a.author_name, ' ')) AS targets
    FROM author_aliases a
    GROUP BY 1
)
SELECT *, alias_name = author_name AS is_self,
       NOT is_self AND author_name IN (SELECT alias_name FROM winners WHERE alias_name <> author_name) AS is_chained
FROM winners
