SELECT coalesce(regexp_extract_all(logs, 'run opened for ([^\n]*)', 1)[1], 'unknown') AS indicator_id,
       coalesce(regexp_extract_all(logs, 'run aborted: ([^:\n]*)', 1)[1], 'unknown') AS cause,
       count(*) AS failures, count(DISTINCT job_name) AS jobs,
       min(logged_at) AS first_at, max(logged_at) AS last_at
FROM run_log
WHERE status = 'fail'
GROUP BY ALL
