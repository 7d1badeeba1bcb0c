WITH
-- include operators._cleaned
, sightings AS (
    SELECT indicator_id, year, country_code, fetched_at, arg_max(value, obs_id) AS value
    FROM usable
    GROUP BY ALL
),
runs AS (
    SELECT indicator_id, year, country_code, value, min(fetched_at) AS valid_from, count(*) AS sightings
    FROM (
        SELECT *,
               row_number() OVER (PARTITION BY indicator_id, year, country_code ORDER BY fetched_at)
               - row_number() OVER (
                   PARTITION BY indicator_id, year, country_code, value ORDER BY fetched_at
               ) AS others_before
        FROM sightings
    )
    GROUP BY indicator_id, year, country_code, value, others_before
)
SELECT indicator_id, year, country_code, (row_number() OVER figure)::INT AS version, value,
       valid_from, lead(valid_from) OVER figure AS valid_to, sightings
FROM runs
WINDOW figure AS (PARTITION BY indicator_id, year, country_code ORDER BY valid_from)
