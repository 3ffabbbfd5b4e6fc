SELECT least(src_id, dst_id) AS src_id, greatest(src_id, dst_id) AS dst_id, papers, citations FROM collaborations
