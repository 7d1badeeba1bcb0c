WITH wanted (indicator_id, first_year, last_year) AS (VALUES ('FP.CPI.TOTL', 2019, 2021)),
start_rows AS (FROM stored_panel),
-- include plans._refreshed
SELECT year, country_code, country_name, region, value AS cpi,
       avg_by_year AS avg_cpi_by_year, avg_by_region AS avg_cpi_by_region,
       rank_by_year AS rank_cpi_by_year, rank_by_region AS rank_cpi_by_region
FROM ranked
