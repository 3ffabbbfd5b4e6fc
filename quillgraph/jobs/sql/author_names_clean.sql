WITH
-- include: mentions
SELECT raw_name, name AS clean_name, via_alias, count(*) AS mentions FROM mentions GROUP BY ALL
