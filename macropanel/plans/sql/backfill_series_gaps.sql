WITH
-- include operators._cleaned
, stored AS (
    FROM stored_panel SEMI JOIN (FROM indicator_registry WHERE enabled) USING (indicator_id)
),
spans AS (
    SELECT indicator_id, country_code, min(year) AS first_year, max(year) AS last_year
    FROM stored
    GROUP BY ALL
),
panel AS (
    FROM stored
    UNION ALL BY NAME
    FROM newest
    JOIN spans USING (indicator_id, country_code)
    ANTI JOIN stored USING (indicator_id, country_code, year)
    WHERE year BETWEEN first_year AND last_year
),
-- include operators._ranked
SELECT * FROM ranked
