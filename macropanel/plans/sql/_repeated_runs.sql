-- Every run of each `chosen` indicator, up to the first that does not raise its highest year.
-- include plans._extracts
, reach AS (
    SELECT indicator_id, first_year, last_year, max(year) AS reached, count(*) AS rows_loaded
    FROM loadable
    GROUP BY ALL
),
marks AS (
    SELECT indicator_id, 1 AS run_no, max(year) AS mark
    FROM chosen LEFT JOIN stored_panel USING (indicator_id)
    GROUP BY indicator_id
    UNION ALL
    SELECT m.indicator_id, run_no + 1, reached
    FROM marks m
    JOIN reach r ON r.indicator_id = m.indicator_id AND first_year = coalesce(mark + 1, 2019)
        AND last_year = coalesce(mark + 1, 2021) AND reached > coalesce(mark, -1)
),
runs AS (
    SELECT indicator_id, run_no, coalesce(mark + 1, 2019) AS first_year,
           coalesce(mark + 1, 2021) AS last_year
    FROM marks
),
writes AS (
    FROM loadable JOIN runs USING (indicator_id, first_year, last_year)
    UNION ALL BY NAME
    SELECT *, 0 AS run_no FROM stored_panel SEMI JOIN chosen USING (indicator_id)
)
