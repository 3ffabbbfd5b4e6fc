WITH
-- include: typed_pairs
, nodes AS (SELECT * FROM author_nodes QUALIFY author_id = min(author_id) OVER (PARTITION BY author_name))
SELECT pair_no, a.author_id AS src_id, a.job_title AS src_label, b.author_id AS dst_id, b.job_title AS dst_label,
       papers, citations, papers + 0.5::DOUBLE * citations AS weight
FROM typed_pairs
JOIN nodes a ON a.author_name = name1
JOIN nodes b ON b.author_name = name2
