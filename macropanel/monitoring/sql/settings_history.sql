WITH starts AS (
    SELECT job_name, run_id, logged_at, config::JSON AS config,
           row_number() OVER in_job AS nth, lead(logged_at) OVER in_job AS next_at,
           EXISTS (
               FROM run_log f WHERE f.status = 'fail' AND f.job_name = s.job_name AND f.run_id = s.run_id
           ) AS has_failed
    FROM run_log s
    WHERE status = 'start' AND json_type(config) = 'OBJECT'
    WINDOW in_job AS (PARTITION BY job_name ORDER BY logged_at, run_id)
),
settings AS (
    SELECT s.* EXCLUDE (config), e.key AS setting, e.value ->> '$' AS value
    FROM starts s, json_each(config) e
    QUALIFY e.id = max(e.id) OVER (PARTITION BY job_name, nth, e.key) AND e.type = 'VARCHAR'
)
SELECT job_name, setting, min(logged_at) AS valid_from, arg_min(run_id, nth) AS first_run_id, value,
       arg_max_null(next_at, nth) AS valid_to, count(*) AS starts,
       count(*) FILTER (has_failed) AS failed
FROM (
    SELECT *, nth - row_number() OVER (PARTITION BY job_name, setting, value ORDER BY nth) AS stretch
    FROM settings
)
GROUP BY job_name, setting, value, stretch
