SELECT country_code, year, attribute, old_label, new_label, count(*) AS indicators
FROM (
    SELECT *, lag(new_label) OVER (
        PARTITION BY indicator_id, country_code, attribute ORDER BY year
    ) AS old_label
    FROM (
        SELECT *, 'country_name' AS attribute, country_name AS new_label FROM stored_panel
        UNION ALL
        SELECT *, 'region', nullif(region, 'nan') FROM stored_panel
    )
    WHERE new_label IS NOT NULL
)
WHERE old_label <> new_label
GROUP BY ALL
