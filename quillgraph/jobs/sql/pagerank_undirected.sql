WITH RECURSIVE
-- include: scopes
, links AS (SELECT * FROM scope_edges UNION ALL SELECT scope, dst_id, src_id FROM scope_edges),
-- include: increments
SELECT scope, author_id, author_name, pagerank FROM members JOIN ranks USING (scope, author_id)
