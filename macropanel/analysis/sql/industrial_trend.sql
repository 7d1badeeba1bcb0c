WITH figures AS (
    FROM stored_panel WHERE indicator_id = 'NV.IND.TOTL.KD.ZG' AND region <> 'nan'
)
SELECT country_code, last(country_name ORDER BY year) AS country_name,
       min(year) AS first_year, max(year) AS last_year, count(*)::INT AS years,
       avg(value) AS mean_growth, if(count(*) > 1, regr_slope(value, year), NULL) AS slope,
       (count(*) FILTER (value < 0))::INT AS negative_years,
       first(year ORDER BY value DESC, year) AS best_year, first(year ORDER BY value, year) AS worst_year
FROM figures
GROUP BY country_code
