WITH
-- include: screened_articles
, cells AS (
    SELECT 'raw' AS stage, * FROM scraped_articles UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'clean', *
    FROM (SELECT * EXCLUDE (status) REPLACE (citations::TEXT AS citations) FROM screened WHERE status = 'kept')
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
typed AS (
    SELECT unnest(['raw', 'clean']) AS stage, column_name, 'string' AS data_type
    FROM information_schema.columns WHERE table_name = 'scraped_articles'
    UNION ALL VALUES ('clean', 'researcher', 'string'), ('clean', 'citations', 'bigint')
)
SELECT stage, column_name, data_type, count(cells.stage) AS row_count, count(cells.stage) - count(cell) AS null_count,
       count(DISTINCT cell) AS distinct_values, count(*) FILTER (regexp_full_match(cell, '[0-9]{1,9}')) AS number_count
FROM typed LEFT JOIN cells USING (stage, column_name)
GROUP BY ALL
