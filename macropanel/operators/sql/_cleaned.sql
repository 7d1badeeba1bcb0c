listed AS (SELECT DISTINCT * FROM economies WHERE code IS NOT NULL),
renamed AS (
    SELECT obs_id, fetched_at, landed_at, date AS year, countryiso3code AS country_code,
           country.value AS country_name, indicator.id AS indicator_id,
           indicator.value AS indicator_value, value
    FROM observations
),
reported AS (SELECT * FROM renamed WHERE year IS NOT NULL AND NOT isnan(value)),
typed AS (
    SELECT * REPLACE (if(regexp_full_match(year, '[0-9]{4}'), try_cast(year AS INT), NULL) AS year)
    FROM reported
),
enriched AS (SELECT typed.*, region FROM typed JOIN listed ON country_code = code),
usable AS (
    SELECT * FROM enriched WHERE year IS NOT NULL AND indicator_id IS NOT NULL AND isfinite(value)
),
newest AS (
    SELECT * FROM usable
    QUALIFY row_number() OVER (
        PARTITION BY indicator_id, year, country_code ORDER BY fetched_at DESC, obs_id DESC
    ) = 1
),
releases AS (
    SELECT indicator_id, year, country_code,
           first(value ORDER BY fetched_at, obs_id) AS first_value,
           last(value ORDER BY fetched_at, obs_id) AS last_value,
           min(fetched_at) AS first_at, max(fetched_at) AS last_at
    FROM usable
    GROUP BY ALL
)
