SELECT make_timestamp(epoch_us(fetched_at))::DATE AS fetch_day, indicator.id AS indicator_id,
       count(*) AS deliveries,
       count(*) FILTER (value IS NULL OR isnan(value)) AS missing_values,
       count(*) FILTER (landed_at > fetched_at + INTERVAL 24 HOUR) AS late_rows,
       max(landed_at) AS last_landed_at
FROM observations
GROUP BY ALL
