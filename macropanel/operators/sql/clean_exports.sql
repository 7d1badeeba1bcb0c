WITH
-- include operators._cleaned
SELECT * EXCLUDE (obs_id, fetched_at, landed_at)
FROM typed
WHERE year IS NOT NULL AND country_name IN ('Australia', 'New Zealand', 'Italy', 'United States')
