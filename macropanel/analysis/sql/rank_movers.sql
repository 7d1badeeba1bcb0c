WITH figures AS (
    FROM stored_panel WHERE indicator_id = 'NY.GDP.MKTP.CD' AND region <> 'nan'
),
moves AS (
    SELECT n.year, n.country_code,
           rank() OVER (PARTITION BY n.year ORDER BY o.value DESC) AS old_rank,
           rank() OVER (PARTITION BY n.year ORDER BY n.value DESC) AS new_rank,
           abs(old_rank - new_rank) AS places, if(new_rank < old_rank, 'up', 'down') AS direction
    FROM figures n
    JOIN figures o ON o.country_code = n.country_code AND o.year = n.year - 5
)
SELECT year, direction,
       (row_number() OVER (PARTITION BY year, direction ORDER BY places DESC, country_code))::INT
           AS position,
       country_code, old_rank, new_rank, places
FROM moves
WHERE places > 0
QUALIFY position <= 10
