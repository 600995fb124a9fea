WITH {experiments_base}
SELECT run_id, key, max(step) AS step, arg_max(value, step) AS value
FROM rec WHERE value IS NOT NULL
GROUP BY run_id, key
