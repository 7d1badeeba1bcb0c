WITH panel AS (FROM stored_panel WHERE indicator_id = 'FP.CPI.TOTL'),
-- include operators._ranked
SELECT year, country_code, country_name, region, value AS cpi,
       avg_by_year AS avg_cpi_by_year, avg_by_region AS avg_cpi_by_region,
       rank_by_year AS rank_cpi_by_year, rank_by_region AS rank_cpi_by_region
FROM ranked
