WITH figures AS (
    FROM stored_panel WHERE indicator_id = 'NY.GDP.MKTP.CD' AND region <> 'nan'
),
ranked AS (
    SELECT year, country_code, country_name, region, value AS gdp,
           rank() OVER (PARTITION BY year ORDER BY value DESC) AS gdp_rank,
           value / nullif(sum(value) OVER (PARTITION BY year), 0) AS share
    FROM figures
)
SELECT r.*, p.gdp_rank AS previous_rank
FROM ranked r
LEFT JOIN ranked p ON p.country_code = r.country_code AND p.year = r.year - 1
WHERE r.gdp_rank <= 10
