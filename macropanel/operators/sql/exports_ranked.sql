WITH panel AS (FROM stored_panel WHERE indicator_id = 'TX.VAL.MRCH.XD.WD'),
-- include operators._ranked
SELECT year, country_code, country_name, region, value AS exports,
       avg_by_year AS avg_exports_by_year, avg_by_region AS avg_exports_by_region,
       rank_by_year AS rank_exports_by_year, rank_by_region AS rank_exports_by_region
FROM ranked
