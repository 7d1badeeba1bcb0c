WITH figures AS (FROM stored_panel WHERE region <> 'nan')
SELECT indicator_id, year,
       ['region_income', 'region', 'income', 'world'][1 + grouping(region, income_group)] AS level,
       region, income_group, count(*) AS countries, avg(value) AS mean_value,
       median(value) AS median_value, min(value) AS min_value, max(value) AS max_value
FROM (
    SELECT f.*, coalesce(income_group, 'unrated') AS income_group
    FROM figures f
    LEFT JOIN (SELECT DISTINCT code, income_group FROM economies) ON code = country_code
)
GROUP BY indicator_id, year, CUBE (region, income_group)
