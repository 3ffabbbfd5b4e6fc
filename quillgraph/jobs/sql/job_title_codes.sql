WITH
-- include: title_codes
SELECT * FROM coded
