WITH
-- include: clustering
SELECT * FROM clustering
