WITH
-- include operators._cleaned
SELECT DISTINCT * EXCLUDE (landed_at) FROM usable
