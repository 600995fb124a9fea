WITH {experiments_base},
e AS (
  SELECT run_id, step, value,
         row_number() OVER (PARTITION BY run_id ORDER BY step) AS epoch,
         min(value) OVER (PARTITION BY run_id ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_min
  FROM rec WHERE key = 'val_loss'
),
g AS (
  SELECT *, coalesce(max(CASE WHEN value IS NOT NULL AND (prev_min IS NULL OR value < prev_min) THEN epoch END)
           OVER (PARTITION BY run_id ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS last_gain
  FROM e
),
runlen AS (
  SELECT run_id, coalesce(min(CASE WHEN epoch - last_gain >= 3 THEN epoch END), max(epoch)) AS epochs_run
  FROM g GROUP BY run_id
)
SELECT r.run_id, CAST(r.epochs_run AS INTEGER) AS epochs_run,
       CAST(arg_min(g.epoch, g.value * 1e0) FILTER (WHERE g.value IS NOT NULL AND g.epoch <= r.epochs_run) AS INTEGER) AS best_epoch,
       min(g.value) FILTER (WHERE g.epoch <= r.epochs_run) AS best_loss,
       max(g.value) FILTER (WHERE g.epoch = CASE WHEN r.epochs_run > 4 THEN r.epochs_run - 3 ELSE r.epochs_run END) AS reported_loss
FROM runlen r JOIN g USING (run_id)
GROUP BY r.run_id, r.epochs_run
