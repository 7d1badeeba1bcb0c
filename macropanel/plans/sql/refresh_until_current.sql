WITH RECURSIVE chosen AS (FROM indicator_registry WHERE enabled),
-- include plans._repeated_runs
SELECT r.indicator_id, run_no, r.first_year || ':' || r.last_year AS date_range,
       CASE WHEN f.indicator_id IS NOT NULL THEN 'failed'
            WHEN reach.rows_loaded > 0 THEN 'loaded'
            ELSE 'empty' END AS outcome,
       coalesce(reach.rows_loaded, 0) AS rows_loaded,
       (
           SELECT count(DISTINCT (year, country_code))
           FROM writes w WHERE w.indicator_id = r.indicator_id AND w.run_no <= r.run_no
       ) AS table_rows
FROM runs r
LEFT JOIN failing f USING (indicator_id, first_year, last_year)
LEFT JOIN reach USING (indicator_id, first_year, last_year)
