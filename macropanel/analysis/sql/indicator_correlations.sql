WITH figures AS (FROM stored_panel WHERE region <> 'nan'),
points AS (
    SELECT a.indicator_id AS indicator_a, b.indicator_id AS indicator_b, a.value AS x, b.value AS y,
           row_number() OVER (PARTITION BY a.indicator_id, b.indicator_id ORDER BY a.value) AS place_x,
           row_number() OVER (PARTITION BY a.indicator_id, b.indicator_id ORDER BY b.value) AS place_y
    FROM figures a
    JOIN figures b USING (country_code, year)
    WHERE a.indicator_id < b.indicator_id
),
ranked AS (
    SELECT *, avg(place_x) OVER (PARTITION BY indicator_a, indicator_b, x) AS rank_x,
           avg(place_y) OVER (PARTITION BY indicator_a, indicator_b, y) AS rank_y
    FROM points
)
SELECT indicator_a, indicator_b, count(*) AS points,
       if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS pearson,
       if(min(x) < max(x) AND min(y) < max(y), corr(rank_x, rank_y), NULL) AS spearman
FROM ranked
GROUP BY ALL
HAVING count(*) >= 3
