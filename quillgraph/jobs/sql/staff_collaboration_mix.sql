WITH
-- include: network
SELECT p.author_id, p.author_name,
       count(DISTINCT other_id) FILTER (other.is_internal) AS internal_partners,
       count(DISTINCT other_id) FILTER (NOT other.is_internal) AS external_partners,
       coalesce(sum(weight) FILTER (other.is_internal), 0) AS internal_weight,
       coalesce(sum(weight) FILTER (NOT other.is_internal), 0) AS external_weight,
       internal_partners / nullif(internal_partners + external_partners, 0) AS internal_share
FROM people p
LEFT JOIN ties ON ties.author_id = p.author_id
LEFT JOIN people other ON other.author_id = other_id
WHERE p.is_internal
GROUP BY p.author_id, p.author_name
