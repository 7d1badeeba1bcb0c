WITH
-- include operators._cleaned
SELECT DISTINCT obs_id, country_code AS code_as_sent, year, code AS country_code, country_name,
       indicator_id, indicator_value, value, region
FROM (FROM typed ANTI JOIN listed ON country_code = code)
JOIN listed ON code = translate(
    trim(country_code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
)
WHERE year IS NOT NULL AND country_code <> ''
