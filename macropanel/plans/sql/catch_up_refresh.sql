WITH
-- include operators._cleaned
, enabled AS (SELECT indicator_id FROM indicator_registry WHERE enabled),
stored AS (
    SELECT * REPLACE (nullif(region, 'nan') AS region)
    FROM stored_panel SEMI JOIN enabled USING (indicator_id)
),
batch AS (
    SELECT * REPLACE (nullif(region, 'nan') AS region)
    FROM newest n SEMI JOIN enabled USING (indicator_id)
    WHERE year >= (SELECT coalesce(max(year) - 1, 2019) FROM stored WHERE indicator_id = n.indicator_id)
)
SELECT year, country_code, if(b.value IS NULL, s.country_name, b.country_name) AS country_name,
       indicator_id, if(b.value IS NULL, s.indicator_value, b.indicator_value) AS indicator_value,
       coalesce(b.value, s.value) AS value, if(b.value IS NULL, s.region, b.region) AS region,
       CASE WHEN s.value IS NULL THEN 'inserted'
            WHEN b.value IS NULL THEN 'kept'
            WHEN (s.country_name, s.indicator_value, s.value, s.region)
                IS NOT DISTINCT FROM (b.country_name, b.indicator_value, b.value, b.region)
                THEN 'unchanged'
            ELSE 'updated' END AS action,
       s.value AS old_value
FROM stored s
FULL JOIN batch b USING (indicator_id, year, country_code)
