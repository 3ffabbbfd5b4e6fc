WITH
-- include: scopes
SELECT *, in_degree + out_degree AS total_degree
FROM (
    SELECT scope, author_id, author_name,
           (SELECT count(*) FROM scope_edges e WHERE e.scope = m.scope AND dst_id = author_id) AS in_degree,
           (SELECT count(*) FROM scope_edges e WHERE e.scope = m.scope AND src_id = author_id) AS out_degree
    FROM members m
)
