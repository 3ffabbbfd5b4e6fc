WITH cells AS (
    SELECT 'scraped_articles' AS table_name, *
    FROM scraped_articles UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'repository_records', *
    FROM repository_records UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, ordinal_position::INT AS column_no, count(cells.column_name) AS row_count,
       count(cells.column_name) - count(cell) AS null_count,
       count(*) FILTER (trim(cell, ' ') = '') AS blank_count,
       count(*) FILTER (cell IN ('Unknown', 'Unkown', 'None', 'UNSPECIFIED')) AS marker_count
FROM information_schema.columns
LEFT JOIN cells USING (table_name, column_name)
WHERE table_name IN ('scraped_articles', 'repository_records')
GROUP BY ALL
