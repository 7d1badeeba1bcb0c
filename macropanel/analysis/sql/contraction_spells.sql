WITH figures AS (
    FROM stored_panel WHERE indicator_id = 'NV.IND.TOTL.KD.ZG' AND region <> 'nan'
),
starts AS (
    SELECT country_code, year AS start_year
    FROM figures f
    WHERE value < 0 AND NOT EXISTS (
        FROM figures WHERE country_code = f.country_code AND year = f.year - 1 AND value < 0
    )
),
paths AS (
    SELECT country_code, start_year, year, product(1 + value / 100) OVER onward AS level,
           max(value) OVER onward < 0 AS in_spell
    FROM starts
    JOIN figures USING (country_code)
    WHERE year >= start_year
    WINDOW onward AS (PARTITION BY country_code, start_year ORDER BY year)
    QUALIFY count(*) OVER onward = year - start_year + 1
)
SELECT country_code, start_year, max(year) FILTER (in_spell) AS end_year,
       (count(*) FILTER (in_spell))::INT AS years,
       100 * (arg_max(level, year) FILTER (in_spell) - 1) AS total_pct,
       min(year) FILTER (NOT in_spell AND level >= 1 - 1e-9) AS recovered_year
FROM paths
GROUP BY ALL
