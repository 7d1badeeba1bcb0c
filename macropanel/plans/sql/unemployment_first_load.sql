WITH wanted (indicator_id, first_year, last_year) AS (VALUES ('SL.UEM.TOTL.ZS', 2019, 2021)),
start_rows AS (FROM stored_panel WHERE false),
-- include plans._refreshed
SELECT year, country_code, country_name, region, value AS unemployment,
       avg_by_year AS avg_unemployment_by_year, avg_by_region AS avg_unemployment_by_region,
       rank_by_year AS rank_unemployment_by_year, rank_by_region AS rank_unemployment_by_region
FROM ranked
