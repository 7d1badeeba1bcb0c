WITH
-- include sources._class_rows
, steps AS (
    SELECT edition, lag(edition) OVER (ORDER BY edition) AS earlier
    FROM (SELECT DISTINCT edition FROM class_lines)
    QUALIFY earlier IS NOT NULL
),
older AS (SELECT s.edition, l.* EXCLUDE (edition) FROM steps s JOIN listings l ON l.edition = s.earlier),
newer AS (SELECT l.* FROM steps JOIN listings l USING (edition))
SELECT edition, code,
       CASE WHEN o.code IS NULL THEN 'added'
            WHEN n.code IS NULL THEN 'removed'
            WHEN o.region IS NOT DISTINCT FROM n.region THEN 'income_group'
            WHEN o.income_group IS NOT DISTINCT FROM n.income_group THEN 'region'
            ELSE 'both' END AS change,
       o.region AS old_region, n.region AS new_region,
       o.income_group AS old_income_group, n.income_group AS new_income_group
FROM older o
FULL JOIN newer n USING (edition, code)
WHERE (o.code, o.region, o.income_group) IS DISTINCT FROM (n.code, n.region, n.income_group)
