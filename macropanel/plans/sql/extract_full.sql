WITH wanted AS (SELECT indicator_id, 2019 AS first_year, 2021 AS last_year FROM indicator_registry),
-- include plans._whole_extracts
