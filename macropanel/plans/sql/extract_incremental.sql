WITH chosen AS (FROM indicator_registry),
-- include plans._next_requests
, wanted AS (FROM next_requests),
-- include plans._whole_extracts
