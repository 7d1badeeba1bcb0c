SELECT job_name, run_id, starts, ends, started_at, e.logged_at AS ended_at,
       coalesce(e.status, 'unfinished') AS outcome,
       (epoch_us(e.logged_at) - epoch_us(started_at)) / 1e6 AS seconds,
       regexp_extract_all(e.logs, 'run opened for ([^\n]*)', 1)[1] AS indicator_id
FROM (
    SELECT job_name, run_id, count(*) FILTER (status = 'start') AS starts,
           count(*) FILTER (status <> 'start') AS ends,
           min(logged_at) FILTER (status = 'start') AS started_at
    FROM run_log
    GROUP BY ALL
)
LEFT JOIN (
    FROM run_log WHERE status <> 'start'
    QUALIFY row_number() OVER (PARTITION BY job_name, run_id ORDER BY logged_at DESC, status) = 1
) e USING (job_name, run_id)
