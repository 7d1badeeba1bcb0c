WITH RECURSIVE chosen AS (FROM load_batches WHERE load_method = 'upsert'),
-- include sinks._loaded
SELECT * FROM loaded
