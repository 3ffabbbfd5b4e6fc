SELECT least(c.src_id, c.dst_id) AS src_id, greatest(c.src_id, c.dst_id) AS dst_id, papers, citations,
       papers + 0.5::DOUBLE * citations AS weight, count(*) OVER pair AS merged_rows
FROM collaborations c
WHERE c.src_id <> c.dst_id
WINDOW pair AS (PARTITION BY least(c.src_id, c.dst_id), greatest(c.src_id, c.dst_id))
QUALIFY row_number() OVER (pair ORDER BY papers DESC NULLS LAST, citations DESC NULLS LAST) = 1
