WITH {experiments_base},
trials AS (
  SELECT r.experiment_id, r.run_id, l.value AS m
  FROM runs r JOIN latest l ON l.run_id = r.run_id AND l.key = 'val_rmse'
),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY experiment_id) AS trials,
         row_number() OVER (PARTITION BY experiment_id ORDER BY m, run_id) AS rn
  FROM trials
)
SELECT k.experiment_id, k.run_id AS best_run_id, k.m AS best_val_rmse, k.trials,
       TRY_CAST((SELECT v FROM param_items p WHERE p.run_id = k.run_id AND p.k = 'learning_rate') AS DOUBLE) AS learning_rate,
       TRY_CAST((SELECT v FROM param_items p WHERE p.run_id = k.run_id AND p.k = 'momentum') AS DOUBLE) AS momentum
FROM ranked k WHERE rn = 1
