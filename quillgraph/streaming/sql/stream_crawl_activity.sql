SELECT make_timestamp(epoch_us(scraped_at))::DATE AS visit_day, count(*) AS row_count,
       count(DISTINCT p) AS distinct_rows,
       count(DISTINCT research_name) AS profiles,
       count(*) FILTER (loaded_on - make_timestamp(epoch_us(scraped_at))::DATE >= 3) AS late_rows,
       count(*) FILTER (
           (trim(title, ' ') <> '' AND trim(author_list, ' ') <> '' AND regexp_full_match(citation_count, '[0-9]{1,9}'))
           IS NOT TRUE
       ) AS bad_rows
FROM profile_papers p
GROUP BY visit_day
