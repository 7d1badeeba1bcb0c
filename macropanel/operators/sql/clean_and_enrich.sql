WITH
-- include operators._cleaned
SELECT * EXCLUDE (obs_id, fetched_at, landed_at) FROM enriched WHERE year IS NOT NULL
