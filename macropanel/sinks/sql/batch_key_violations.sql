SELECT batch_id, year, country_code,
       CASE WHEN year IS NULL OR country_code IS NULL THEN 'null_key'
            WHEN count(DISTINCT s) = 1 THEN 'identical_rows'
            ELSE 'conflicting_rows' END AS problem,
       count(*) AS copies, count(DISTINCT s) AS versions
FROM staged_rows s
GROUP BY batch_id, year, country_code
HAVING year IS NULL OR country_code IS NULL OR count(*) > 1
