WITH
-- include operators._cleaned
SELECT indicator_id, year, count(*) AS figures,
       count(*) FILTER (last_value > first_value) AS revised_up,
       count(*) FILTER (last_value < first_value) AS revised_down,
       median(size) AS median_size_pct, max(size) AS max_size_pct
FROM (
    SELECT *, CASE WHEN last_value <> first_value AND first_value <> 0
                   THEN 100 * abs(last_value - first_value) / abs(first_value) END AS size
    FROM releases
)
GROUP BY ALL
