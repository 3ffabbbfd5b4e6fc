WITH RECURSIVE
-- include: scopes
, links AS (SELECT * FROM scope_edges UNION ALL SELECT scope, dst_id, src_id FROM scope_edges),
-- include: increments
,
-- include: title_codes
, nodes AS (SELECT * FROM coded JOIN ranks USING (author_id) WHERE scope = 'internal')
SELECT src_id, a.author_name AS src_name, a.job_title_num AS src_code, a.pagerank AS src_pagerank,
       dst_id, b.author_name AS dst_name, b.job_title_num AS dst_code, b.pagerank AS dst_pagerank,
       papers + 0.5::DOUBLE * citations AS weight
FROM collaborations
JOIN nodes a ON a.author_id = src_id
JOIN nodes b ON b.author_id = dst_id
