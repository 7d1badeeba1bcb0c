SELECT obs_id,
       CASE WHEN date IS NULL THEN 'no_date'
            WHEN value IS NULL OR isnan(value) THEN 'no_value'
            WHEN NOT regexp_full_match(date, '[0-9]{4}') THEN 'bad_date'
            WHEN coalesce(countryiso3code, '') = '' THEN 'no_code'
            WHEN code IS NULL THEN 'unknown_code' END AS reason,
       indicator.id AS indicator_id, countryiso3code, date, count(*) AS copies
FROM observations
LEFT JOIN (SELECT DISTINCT code FROM economies) ON countryiso3code = code
WHERE reason IS NOT NULL
GROUP BY ALL
