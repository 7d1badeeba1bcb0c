WITH figures AS (
    FROM stored_panel WHERE indicator_id = 'NV.IND.TOTL.KD.ZG' AND region <> 'nan'
),
splits AS (
    SELECT s.country_code, s.year AS break_year,
           avg(f.value) FILTER (f.year < s.year) AS mean_before,
           avg(f.value) FILTER (f.year >= s.year) AS mean_after,
           count(*) FILTER (f.year < s.year) AS a, count(*) FILTER (f.year >= s.year) AS b,
           a * b / (a + b) * (mean_after - mean_before) ** 2 AS gain
    FROM figures s
    JOIN figures f USING (country_code)
    GROUP BY s.country_code, s.year
    HAVING a >= 3 AND b >= 3 AND a + b >= 8
)
SELECT country_code, break_year, mean_before, mean_after, gain
FROM (SELECT *, max(gain) OVER (PARTITION BY country_code) AS best FROM splits)
WHERE gain >= best - 1e-9 * greatest(1, best)
QUALIFY break_year = min(break_year) OVER (PARTITION BY country_code)
