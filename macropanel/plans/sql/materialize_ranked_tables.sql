WITH panel AS (FROM stored_panel SEMI JOIN indicator_registry USING (indicator_id)),
-- include operators._ranked
SELECT * FROM ranked
