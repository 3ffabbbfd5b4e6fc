WITH
-- include: scopes
SELECT *
FROM members
SEMI JOIN (SELECT scope, unnest([src_id, dst_id]) AS author_id FROM scope_edges) USING (scope, author_id)
