WITH panel AS (FROM stored_panel),
-- include operators._ranked
SELECT indicator_id, year, country_code, region, value, avg_by_region FROM ranked
