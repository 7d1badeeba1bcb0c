WITH figures AS (FROM stored_panel WHERE region <> 'nan'),
steps AS (
    SELECT n.indicator_id, n.country_code, n.year, n.value, o.value AS before
    FROM figures n
    JOIN figures o ON o.indicator_id = n.indicator_id AND o.country_code = n.country_code
        AND o.year = n.year - 1
),
growths AS (
    SELECT country_code, year, ln(value / before) AS growth, unnest([-2, -1, 0, 1, 2]) AS lead_years
    FROM steps
    WHERE indicator_id = 'NY.GDP.MKTP.CD' AND value > 0 AND before > 0
)
SELECT indicator_id, lead_years, count(*) AS points,
       CASE WHEN max(growth) - min(growth) >= 1e-9 AND max(change) - min(change) >= 1e-9
            THEN corr(growth, change) END AS correlation
FROM growths g
JOIN (SELECT *, value - before AS change FROM steps WHERE indicator_id <> 'NY.GDP.MKTP.CD') c
    ON c.country_code = g.country_code AND c.year = g.year - lead_years
GROUP BY ALL
HAVING count(*) >= 10
