WITH figures AS (FROM stored_panel WHERE region <> 'nan'),
newest AS (
    SELECT indicator_id, country_code, year, value, region,
           max(year) OVER (PARTITION BY indicator_id) - year AS years_old
    FROM figures
    QUALIFY year = max(year) OVER (PARTITION BY indicator_id, country_code)
)
SELECT *, rank() OVER (PARTITION BY indicator_id ORDER BY value DESC) AS world_rank,
       rank() OVER (PARTITION BY indicator_id, region ORDER BY value DESC) AS region_rank
FROM newest WHERE years_old <= 2
UNION ALL
SELECT *, NULL, NULL FROM newest WHERE years_old > 2
