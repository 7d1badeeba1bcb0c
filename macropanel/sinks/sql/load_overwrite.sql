WITH RECURSIVE chosen AS (FROM load_batches WHERE load_method = 'overwrite'),
-- include sinks._loaded
SELECT * FROM loaded
