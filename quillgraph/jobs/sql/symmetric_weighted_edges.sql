WITH
-- include: network
SELECT src_id, dst_id, weight, false AS is_reversed FROM edges
UNION ALL
SELECT dst_id, src_id, weight, true FROM edges
