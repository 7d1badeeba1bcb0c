WITH chosen AS (FROM indicator_registry WHERE enabled),
-- include plans._next_requests
, wanted AS (FROM next_requests),
start_rows AS (FROM stored_panel),
-- include plans._refreshed
SELECT * FROM ranked
