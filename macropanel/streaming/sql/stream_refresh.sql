WITH
-- include operators._cleaned
, panel AS (FROM newest SEMI JOIN (FROM indicator_registry WHERE enabled) USING (indicator_id)),
-- include operators._ranked
SELECT * FROM ranked
