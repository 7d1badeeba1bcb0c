WITH figures AS (FROM stored_panel WHERE region <> 'nan'),
steps AS (
    SELECT n.*, o.value AS before
    FROM figures n
    JOIN figures o ON o.indicator_id = n.indicator_id AND o.country_code = n.country_code
        AND o.year = n.year - 1
),
points AS (
    SELECT u.region, u.value - u.before AS y, i.value AS g, 100 * (c.value / c.before - 1) AS p
    FROM steps u
    JOIN steps c USING (country_code, year)
    JOIN figures i USING (country_code, year)
    WHERE u.indicator_id = 'SL.UEM.TOTL.ZS' AND c.indicator_id = 'FP.CPI.TOTL' AND c.before > 0
        AND i.indicator_id = 'NV.IND.TOTL.KD.ZG'
),
-- A coefficient is the slope of y on what the other regressor leaves of its own.
partialled AS (
    SELECT *, g - p * regr_slope(g, p) OVER (PARTITION BY region) AS own_g,
           p - g * regr_slope(p, g) OVER (PARTITION BY region) AS own_p
    FROM points
    WHERE region IN (
        SELECT region FROM points GROUP BY region
        HAVING max(g) - min(g) > 1e-9 AND max(p) - min(p) > 1e-9 AND corr(g, p) ** 2 < 1 - 1e-12
    )
),
slopes AS (
    SELECT region, regr_slope(y, own_g) AS growth_coef, regr_slope(y, own_p) AS inflation_coef
    FROM partialled
    GROUP BY region
)
SELECT region, count(*) AS points, avg(y - growth_coef * g - inflation_coef * p) AS intercept,
       growth_coef, inflation_coef,
       CASE WHEN max(y) - min(y) > 1e-9
            THEN 1 - var_pop(y - growth_coef * g - inflation_coef * p) / var_pop(y) END AS r_squared
FROM points
LEFT JOIN slopes USING (region)
GROUP BY region, growth_coef, inflation_coef
HAVING count(*) >= 10
