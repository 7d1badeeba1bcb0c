WITH
-- include sources._pages
SELECT s.*,
       coalesce(sum(json_array_length(reply, '$[1]')) FILTER (page < stop_page), 0)::BIGINT AS records,
       max(try_cast(reply ->> '$[0].total' AS BIGINT))
           FILTER (page = 1 AND kind = 'data' AND json_type(reply, '$[0].total') LIKE '%INT') AS announced,
       count(*) FILTER (page > stop_page) AS unread_pages
FROM request_stops s
JOIN page_kinds p USING (request_id)
GROUP BY ALL
