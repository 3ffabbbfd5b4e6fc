people AS (SELECT *, job_title IS DISTINCT FROM 'Unkown' AS is_internal FROM author_nodes),
edges AS (
    SELECT *, papers + 0.5::DOUBLE * citations AS weight
    FROM collaborations
    WHERE src_id IN (SELECT author_id FROM people) AND dst_id IN (SELECT author_id FROM people)
),
ties AS (
    SELECT src_id AS author_id, dst_id AS other_id, papers, citations, weight FROM edges WHERE src_id <> dst_id
    UNION ALL
    SELECT dst_id, src_id, papers, citations, weight FROM edges WHERE src_id <> dst_id
),
adjacent AS (SELECT DISTINCT author_id, other_id FROM ties)
