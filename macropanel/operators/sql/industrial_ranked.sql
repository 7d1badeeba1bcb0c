WITH panel AS (FROM stored_panel WHERE indicator_id = 'NV.IND.TOTL.KD.ZG'),
-- include operators._ranked
SELECT year, country_code, country_name, region, value AS industrial,
       avg_by_year AS avg_industrial_by_year, avg_by_region AS avg_industrial_by_region,
       rank_by_year AS rank_industrial_by_year, rank_by_region AS rank_industrial_by_region
FROM ranked
