WITH runs AS (
    SELECT job_name, run_id, min(logged_at) FILTER (status = 'fail') AS failed_at,
           min(logged_at) FILTER (status = 'success') AS succeeded_at
    FROM run_log
    WHERE status <> 'start'
    GROUP BY ALL
)
SELECT f.job_name, min(f.run_id) AS first_run_id, max(f.run_id) AS last_run_id,
       count(*) AS failed_runs, min(f.failed_at) AS began_at, s.succeeded_at AS recovered_at
FROM (FROM runs WHERE succeeded_at IS NULL) f
ASOF LEFT JOIN (FROM runs WHERE succeeded_at IS NOT NULL) s
    ON f.job_name = s.job_name AND f.run_id < s.run_id
GROUP BY f.job_name, s.run_id, s.succeeded_at
HAVING count(*) >= 2
