SELECT obs_id, fetched_at, landed_at, indicator.id AS indicator_id, indicator.value AS indicator_value,
       country.id AS country_id, country.value AS country_value, countryiso3code, date, value, unit,
       obs_status, decimal
FROM observations
