WITH RECURSIVE
-- include: scopes
, links AS (SELECT * FROM scope_edges),
-- include: increments
SELECT * FROM members JOIN ranks USING (scope, author_id)
