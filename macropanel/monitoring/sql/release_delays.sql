WITH
-- include operators._cleaned
SELECT indicator_id, year, len(days) AS figures, days[1] AS days_to_first,
       days[(len(days) + 1) // 2] AS days_to_half,
       days[(9 * len(days) + 9) // 10] AS days_to_nine_tenths, days[-1] AS days_to_last
FROM (
    SELECT indicator_id, year,
           list_sort(list((make_timestamp(epoch_us(first_at))::DATE - make_date(year, 12, 31))::INT))
               AS days
    FROM releases
    GROUP BY ALL
)
