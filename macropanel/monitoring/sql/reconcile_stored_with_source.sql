WITH
-- include operators._cleaned
SELECT indicator_id, year, country_code,
       CASE WHEN n.value IS NULL THEN 'stored_only'
            WHEN s.value IS NOT NULL THEN 'revised'
            WHEN year <= max_year THEN 'missed'
            ELSE 'pending' END AS finding,
       s.value AS stored_value, n.value AS source_value
FROM stored_panel s
FULL JOIN newest n USING (indicator_id, year, country_code)
JOIN (SELECT indicator_id, max(year) AS max_year FROM stored_panel GROUP BY ALL) USING (indicator_id)
WHERE s.value IS DISTINCT FROM n.value
