-- What a run of any indicator loads for any range that it may request, and which runs fail.
-- include sources._pages
, spans AS (
    SELECT request_id, request_year AS first_year, request_year AS last_year FROM request_stops
    UNION ALL
    SELECT request_id, 2019, 2021 FROM request_stops WHERE request_year BETWEEN 2019 AND 2021
),
extracted AS (
    SELECT requested_id AS indicator_id, first_year, last_year,
           if(regexp_full_match(date, '[0-9]{4}'), try_cast(date AS INT), NULL) AS year,
           code AS country_code, country_value AS country_name, value, region
    FROM delivered
    JOIN spans USING (request_id)
    LEFT JOIN (SELECT DISTINCT code, region FROM economies) ON code = countryiso3code
    WHERE date IS NOT NULL AND value IS NOT NULL
),
failing AS (
    SELECT indicator_id, first_year, last_year
    FROM request_stops JOIN spans USING (request_id) WHERE stop_reason <> 'end'
    UNION
    SELECT indicator_id, first_year, last_year
    FROM extracted
    GROUP BY indicator_id, first_year, last_year, year, country_code
    HAVING year IS NULL OR count(country_code) > 1
),
loadable AS (
    FROM extracted ANTI JOIN failing USING (indicator_id, first_year, last_year)
    WHERE country_code IS NOT NULL
)
