-- Applies the batches in `chosen` one by one, holding each table as a list of rows.
queue AS (
    SELECT *, row_number() OVER (PARTITION BY indicator_id ORDER BY batch_id) AS turn,
           [(r.year, r.country_code) FOR r IN incoming] AS incoming_keys
    FROM (
        SELECT *, coalesce((
            SELECT list(struct_pack(year, country_code, country_name, indicator_value, value, region))
            FROM staged_rows s WHERE s.batch_id = chosen.batch_id
        ), []) AS incoming
        FROM chosen
    )
),
states AS (
    SELECT indicator_id, 0::BIGINT AS turn, NULL::VARCHAR AS outcome, coalesce((
        SELECT list(struct_pack(year, country_code, country_name, indicator_value, value, region))
        FROM stored_panel p WHERE p.indicator_id = targets.indicator_id
    ), []) AS content
    FROM (SELECT DISTINCT indicator_id FROM chosen) targets
    UNION ALL
    SELECT q.indicator_id, q.turn,
           CASE WHEN len(incoming) = 0 THEN 'empty'
                WHEN coalesce(load_method, '') NOT IN ('insert', 'upsert', 'overwrite') THEN 'bad_method'
                WHEN list_bool_or([r.year IS NULL OR r.country_code IS NULL FOR r IN incoming])
                    THEN 'null_key'
                WHEN list_unique(incoming_keys) < len(incoming) THEN 'repeated_key'
                WHEN load_method = 'insert'
                    AND list_has_any(incoming_keys, [(r.year, r.country_code) FOR r IN content])
                    THEN 'key_exists'
                ELSE 'applied' END AS verdict,
           CASE WHEN verdict <> 'applied' THEN content
                WHEN load_method = 'overwrite' THEN incoming
                ELSE incoming
                    || [r FOR r IN content IF NOT list_contains(incoming_keys, (r.year, r.country_code))]
                END
    FROM states s
    JOIN queue q ON q.indicator_id = s.indicator_id AND q.turn = s.turn + 1
),
loaded AS (
    SELECT year, country_code, country_name, indicator_id, indicator_value, value, region
    FROM (
        SELECT indicator_id, unnest(arg_max(content, turn), recursive := true)
        FROM states
        GROUP BY indicator_id
    )
)
