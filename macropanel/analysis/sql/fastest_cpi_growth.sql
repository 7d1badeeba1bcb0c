WITH figures AS (
    FROM stored_panel WHERE indicator_id = 'FP.CPI.TOTL' AND region <> 'nan' AND value > 0
)
SELECT *, rank() OVER (ORDER BY round(yearly_pct, 6) DESC) AS growth_rank
FROM (
    SELECT country_code, min(year) AS first_year, max(year) AS last_year,
           arg_min(value, year) AS first_cpi, arg_max(value, year) AS last_cpi,
           100 * ((last_cpi / first_cpi) ** (1 / (last_year - first_year)) - 1) AS yearly_pct
    FROM figures
    GROUP BY country_code
    HAVING count(*) >= 2
)
