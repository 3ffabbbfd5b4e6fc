SELECT column_name, label, count(*) AS row_count,
       rank() OVER (PARTITION BY column_name ORDER BY count(*) DESC) AS count_rank
FROM scraped_articles
UNPIVOT INCLUDE NULLS (label FOR column_name IN (profile_author, pub_date, citation, journal, publisher))
GROUP BY column_name, label
