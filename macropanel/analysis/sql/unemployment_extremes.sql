WITH figures AS (
    FROM stored_panel WHERE indicator_id = 'SL.UEM.TOTL.ZS' AND region <> 'nan'
)
SELECT year, region, extreme, country_code, country_name, value AS unemployment, countries, region_mean
FROM (
    SELECT year, region, count(*) AS countries, avg(value) AS region_mean,
           unnest(['highest', 'lowest']) AS extreme, unnest([max(value), min(value)]) AS value
    FROM figures
    GROUP BY year, region
)
JOIN figures USING (year, region, value)
