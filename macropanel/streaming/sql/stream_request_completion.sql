WITH
-- include sources._pages
SELECT s.request_id, s.indicator_id, s.request_year, stop_page - 1 AS data_pages,
       coalesce(sum(json_array_length(reply, '$[1]')) FILTER (kind = 'data'), 0)::BIGINT AS records,
       max(fetched_at) AS completed_at
FROM request_stops s
JOIN page_kinds p ON p.request_id = s.request_id AND page <= stop_page
WHERE stop_reason = 'end'
GROUP BY ALL
