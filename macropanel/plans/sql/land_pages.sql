WITH
-- include sources._pages
SELECT row_number() OVER (ORDER BY request_id, page, position) AS obs_id, p.fetched_at,
       d.* EXCLUDE (request_id, page, position, requested_id, request_year, stop_reason)
FROM delivered d
JOIN page_kinds p USING (request_id, page)
WHERE stop_reason = 'end'
