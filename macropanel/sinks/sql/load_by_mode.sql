WITH RECURSIVE chosen AS (FROM load_batches),
-- include sinks._loaded
SELECT batch_id, indicator_id, outcome, len(incoming) AS batch_rows, len(content) AS rows_after,
       coalesce(list_sum([r.value FOR r IN content]), 0) AS value_sum_after
FROM states
JOIN queue USING (indicator_id, turn)
