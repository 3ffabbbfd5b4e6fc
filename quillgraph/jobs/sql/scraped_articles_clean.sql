WITH
-- include: screened_articles
SELECT * FROM screened
