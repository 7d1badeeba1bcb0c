SELECT indicator_id, date, count(DISTINCT obs_id) AS records,
       count(DISTINCT obs_id) FILTER (NOT isnan(value)) AS with_value
FROM indicator_registry
LEFT JOIN observations ON indicator.id = indicator_id
GROUP BY ALL
