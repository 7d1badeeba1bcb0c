-- The records of each range in `wanted` whose requests are all complete.
-- include sources._pages
, sound AS (
    FROM wanted w
    ANTI JOIN request_stops s ON s.indicator_id = w.indicator_id AND stop_reason <> 'end'
        AND request_year BETWEEN first_year AND last_year
)
SELECT d.* EXCLUDE (requested_id, request_year, stop_reason)
FROM delivered d
JOIN sound s ON s.indicator_id = requested_id AND request_year BETWEEN first_year AND last_year
