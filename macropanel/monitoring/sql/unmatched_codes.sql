SELECT u.*, e.code AS suggested_code
FROM (
    SELECT countryiso3code, count(DISTINCT obs_id) AS records,
           count(DISTINCT indicator.id) AS indicators,
           min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
           last(country.value ORDER BY fetched_at, obs_id) AS last_name
    FROM observations ANTI JOIN economies ON code = countryiso3code
    GROUP BY ALL
) u
LEFT JOIN (SELECT DISTINCT code FROM economies) e ON e.code = translate(
    trim(countryiso3code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
)
