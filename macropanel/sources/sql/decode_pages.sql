WITH
-- include sources._pages
SELECT * FROM page_records
