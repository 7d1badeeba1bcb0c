-- The ranked tables after one run for each row of `wanted`, starting from `start_rows`.
-- include plans._extracts
, batch AS (FROM loadable SEMI JOIN wanted USING (indicator_id, first_year, last_year)),
panel AS (
    FROM batch
    UNION ALL BY NAME
    FROM start_rows
    SEMI JOIN wanted USING (indicator_id)
    ANTI JOIN batch USING (indicator_id, year, country_code)
),
-- include operators._ranked
