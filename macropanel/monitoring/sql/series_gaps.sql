WITH
-- include operators._cleaned
SELECT *, gap_to - gap_from + 1 AS missing_years,
       (
           SELECT count(DISTINCT year)::INT FROM typed t
           WHERE t.indicator_id = g.indicator_id AND t.country_code = g.country_code
               AND year BETWEEN gap_from AND gap_to AND isfinite(value)
       ) AS fillable_years
FROM (
    SELECT indicator_id, country_code, year + 1 AS gap_from,
           lead(year) OVER (PARTITION BY indicator_id, country_code ORDER BY year) - 1 AS gap_to
    FROM stored_panel
) g
WHERE gap_from <= gap_to
