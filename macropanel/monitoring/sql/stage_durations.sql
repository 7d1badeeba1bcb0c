WITH texts AS (
    SELECT job_name, string_split(logs, chr(10)) AS lines,
           unnest(['extract', 'transform', 'load', 'rank']) AS stage
    FROM run_log
),
timed AS (
    SELECT job_name, stage,
           [line FOR line IN lines IF suffix(line, ' - INFO - ' || stage || ' begun')][1] AS begun,
           [line FOR line IN lines IF suffix(line, ' - INFO - ' || stage || ' done')][1] AS done,
           epoch_ms(try_strptime(done[:23], '%Y-%m-%d %H:%M:%S,%g'))
           - epoch_ms(try_strptime(begun[:23], '%Y-%m-%d %H:%M:%S,%g')) AS ms
    FROM texts
)
SELECT job_name, stage, count(*) AS samples, avg(ms) AS mean_ms,
       list(ms ORDER BY ms)[(95 * count(*) + 99) // 100] AS p95_ms, max(ms) AS max_ms
FROM timed
WHERE ms >= 0
GROUP BY ALL
