WITH figures AS (FROM stored_panel WHERE region <> 'nan')
SELECT f.indicator_id, f.year, f.region, count(*) AS countries, avg(f.value) AS plain_mean,
       count(w.value) AS weighted_countries, sum(w.value * f.value) / sum(w.value) AS weighted_mean
FROM figures f
LEFT JOIN (FROM figures WHERE indicator_id = 'NY.GDP.MKTP.CD' AND value > 0) w
    USING (country_code, year)
WHERE f.indicator_id <> 'NY.GDP.MKTP.CD'
GROUP BY ALL
