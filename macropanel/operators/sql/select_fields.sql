SELECT date, countryiso3code, country.value AS country_value, indicator.id AS indicator_id,
       indicator.value AS indicator_value, value
FROM observations
