WITH
-- include operators._cleaned
, stored AS (FROM stored_panel WHERE indicator_id = 'NY.GDP.MKTP.CD'),
batch AS (FROM newest WHERE indicator_id = 'NY.GDP.MKTP.CD'),
merged AS (FROM batch UNION ALL BY NAME FROM stored ANTI JOIN batch USING (year, country_code))
SELECT year, country_code, o.value AS old_value, n.value AS new_value, old_rank, new_rank
FROM (
    SELECT *, rank() OVER (PARTITION BY year ORDER BY value DESC) AS old_rank
    FROM stored WHERE region <> 'nan'
) o
FULL JOIN (
    SELECT *, rank() OVER (PARTITION BY year ORDER BY value DESC) AS new_rank
    FROM merged WHERE region <> 'nan'
) n USING (year, country_code)
WHERE old_rank IS DISTINCT FROM new_rank
