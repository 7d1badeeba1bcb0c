WITH
-- include operators._cleaned
SELECT * EXCLUDE (obs_id, fetched_at, landed_at)
FROM reported
WHERE country_name IN ('Australia', 'New Zealand', 'Italy', 'United States')
