WITH
-- include: network
SELECT src_id, a.author_name AS src_name, a.job_title AS src_title,
       dst_id, b.author_name AS dst_name, b.job_title AS dst_title, papers, citations, weight
FROM edges
JOIN people a ON a.author_id = src_id
JOIN people b ON b.author_id = dst_id
WHERE a.is_internal AND b.is_internal
