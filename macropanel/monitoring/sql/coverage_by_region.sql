SELECT indicator_id, year, region, count(*) AS expected, count(value) AS reported,
       reported / expected AS coverage
FROM (
    SELECT indicator_id, unnest(generate_series(min(year), max(year)))::INT AS year
    FROM stored_panel
    GROUP BY indicator_id
)
JOIN (SELECT DISTINCT code AS country_code, region FROM economies WHERE region <> 'nan')
    ON country_code IS NOT NULL
LEFT JOIN (SELECT * EXCLUDE (region) FROM stored_panel) USING (indicator_id, year, country_code)
GROUP BY indicator_id, year, region
