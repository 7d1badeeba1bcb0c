WITH panel AS (FROM stored_panel WHERE indicator_id = 'SL.UEM.TOTL.ZS'),
-- include operators._ranked
SELECT year, country_code, country_name, region, value AS unemployment,
       avg_by_year AS avg_unemployment_by_year, avg_by_region AS avg_unemployment_by_region,
       rank_by_year AS rank_unemployment_by_year, rank_by_region AS rank_unemployment_by_region
FROM ranked
