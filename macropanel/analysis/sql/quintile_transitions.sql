WITH figures AS (FROM stored_panel WHERE region <> 'nan'),
placed AS (
    SELECT *, (1 + 5 * (rank() OVER (in_year ORDER BY value) - 1) // count(*) OVER in_year)::INT AS fifth
    FROM figures
    WINDOW in_year AS (PARTITION BY indicator_id, year)
)
SELECT a.indicator_id, a.fifth AS from_quintile, b.fifth AS to_quintile, count(*) AS moves,
       count(*) / sum(count(*)) OVER (PARTITION BY a.indicator_id, a.fifth) AS share
FROM placed a
JOIN placed b ON b.indicator_id = a.indicator_id AND b.country_code = a.country_code
    AND b.year = a.year + 1
GROUP BY a.indicator_id, a.fifth, b.fifth
