WITH
-- include sources._pages
SELECT * EXCLUDE (requested_id, request_year, stop_reason) FROM delivered WHERE stop_reason = 'end'
