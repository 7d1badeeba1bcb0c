WITH runs AS (
    SELECT job_name, run_id, min(logged_at) AS since, max(logged_at) AS until FROM run_log GROUP BY ALL
)
SELECT a.job_name, a.run_id AS run_a, b.run_id AS run_b,
       greatest(a.since, b.since) AS overlap_from, least(a.until, b.until) AS overlap_to
FROM runs a
JOIN runs b ON a.job_name = b.job_name AND a.run_id < b.run_id
WHERE overlap_from < overlap_to
