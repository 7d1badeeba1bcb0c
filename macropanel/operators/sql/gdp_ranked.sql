WITH panel AS (FROM stored_panel WHERE indicator_id = 'NY.GDP.MKTP.CD'),
-- include operators._ranked
SELECT year, country_code, country_name, region, value AS gdp,
       avg_by_year AS avg_gdp_by_year, avg_by_region AS avg_gdp_by_region,
       rank_by_year AS rank_gdp_by_year, rank_by_region AS rank_gdp_by_region
FROM ranked
