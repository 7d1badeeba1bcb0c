next_requests AS (
    SELECT indicator_id, coalesce(max(year) + 1, 2019) AS first_year,
           coalesce(max(year) + 1, 2021) AS last_year
    FROM chosen
    LEFT JOIN stored_panel USING (indicator_id)
    GROUP BY indicator_id
)
