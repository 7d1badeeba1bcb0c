SELECT s.job_name, s.run_id, s.logged_at AS started_at, min(e.logged_at) AS ended_at,
       coalesce(first(e.status ORDER BY e.logged_at, e.status), 'overdue') AS outcome
FROM run_log s
LEFT JOIN run_log e ON e.job_name = s.job_name AND e.run_id = s.run_id AND e.status <> 'start'
    AND e.logged_at BETWEEN s.logged_at AND s.logged_at + INTERVAL 60 SECOND
WHERE s.status = 'start'
GROUP BY ALL
