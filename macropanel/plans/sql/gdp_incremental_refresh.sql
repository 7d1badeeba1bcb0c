WITH chosen (indicator_id) AS (VALUES ('NY.GDP.MKTP.CD')),
-- include plans._next_requests
, wanted AS (FROM next_requests),
start_rows AS (FROM stored_panel),
-- include plans._refreshed
SELECT year, country_code, country_name, region, value AS gdp,
       avg_by_year AS avg_gdp_by_year, avg_by_region AS avg_gdp_by_region,
       rank_by_year AS rank_gdp_by_year, rank_by_region AS rank_gdp_by_region
FROM ranked
