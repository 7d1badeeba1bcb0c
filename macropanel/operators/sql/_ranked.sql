ranked AS (
    SELECT indicator_id, year, country_code, country_name, region, value,
           avg(value) OVER in_year AS avg_by_year,
           avg(value) OVER (PARTITION BY indicator_id, region) AS avg_by_region,
           rank() OVER (in_year ORDER BY value DESC) AS rank_by_year,
           rank() OVER (in_year_and_region ORDER BY value DESC) AS rank_by_region
    FROM panel
    WHERE region <> 'nan'
    WINDOW in_year AS (PARTITION BY indicator_id, year),
           in_year_and_region AS (PARTITION BY indicator_id, year, region)
)
