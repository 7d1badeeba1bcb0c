SELECT indicator_id, countryiso3code, date, obs_id, fetched_at, number AS value, obs_status,
       count(*) OVER record AS versions,
       number IS NULL AND count(number) OVER record > 0 AS withdrawn
FROM (
    SELECT DISTINCT *, indicator.id AS indicator_id, if(isnan(value), NULL, value) AS number
    FROM observations
)
WHERE indicator_id <> '' AND countryiso3code <> '' AND date <> ''
WINDOW record AS (PARTITION BY indicator_id, countryiso3code, date)
QUALIFY row_number() OVER (record ORDER BY fetched_at DESC, obs_id DESC) = 1
