WITH
-- include: typed_pairs
SELECT least(name1, name2) AS name_a, greatest(name1, name2) AS name_b, pair_no, origin, papers, citations,
       count(*) OVER pair AS source_rows
FROM typed_pairs
WHERE name1 <> name2
WINDOW pair AS (PARTITION BY least(name1, name2), greatest(name1, name2))
QUALIFY row_number() OVER (pair ORDER BY origin <> 'staff', pair_no) = 1
