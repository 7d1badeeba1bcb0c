WITH
-- include sources._class_rows
, updated AS (
    SELECT indicator_id, year, country_code, value, nullif(p.region, 'nan') AS old_region,
           nullif(if(code IS NULL, p.region, l.region), 'nan') AS region, code
    FROM stored_panel p
    LEFT JOIN (FROM listings WHERE edition = (SELECT max(edition) FROM class_lines)) l
        ON code = country_code
)
SELECT * EXCLUDE (code),
       CASE WHEN code IS NULL THEN 'unlisted'
            WHEN region IS NOT DISTINCT FROM old_region THEN 'same'
            ELSE 'moved' END AS change,
       CASE WHEN region IS NOT NULL
            THEN rank() OVER (PARTITION BY indicator_id, year, region ORDER BY value DESC)
            END AS rank_by_region
FROM updated
