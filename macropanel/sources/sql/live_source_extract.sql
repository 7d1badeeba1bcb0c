WITH api_pages AS (
    FROM page_attempts
    SEMI JOIN indicator_registry USING (indicator_id)
    WHERE attempt <= 6
    QUALIFY attempt = coalesce(
        min(attempt) FILTER (
            status = 200 AND json_type(try_cast(body AS JSON)) = 'ARRAY'
            OR status BETWEEN 400 AND 499 AND status NOT IN (408, 429)
        ) OVER (PARTITION BY request_id, page),
        max(attempt) OVER (PARTITION BY request_id, page)
    )
)
FROM (
-- include sources.request_outcomes
)
