-- Shared definitions of the experiment reference statements: resolved
-- metric records, latest metric values and last-wins parameter maps.
rec AS (
  SELECT run_id, key, step, value, logged_at FROM (
    SELECT run_id, key, step, CASE WHEN (isnan(value) OR CAST(value AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE value END AS value, logged_at,
           row_number() OVER (PARTITION BY run_id, key, step
                              ORDER BY logged_at DESC, CASE WHEN (isnan(value) OR CAST(value AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE value END DESC NULLS LAST) AS rn
    FROM metric_log) t
  WHERE rn = 1
),
latest AS (
  SELECT run_id, key, arg_max(value, step) AS value FROM rec WHERE value IS NOT NULL GROUP BY run_id, key
),
param_items AS (
  SELECT run_id, e.key AS k, arg_max(e.value, i) AS v FROM (
    SELECT run_id, unnest(params) AS e, unnest(generate_series(1, len(params))) AS i FROM runs) t
  WHERE e.key IS NOT NULL GROUP BY run_id, e.key
)
